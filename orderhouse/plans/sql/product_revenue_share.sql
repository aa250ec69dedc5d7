SELECT sku, revenue, quantity,
       CASE WHEN total_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS revenue_share,
       CASE WHEN total_quantity <> 0 THEN CAST(quantity AS DOUBLE) / CAST(total_quantity AS DOUBLE) END AS quantity_share
FROM (
    SELECT sku, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM star GROUP BY sku
),
(SELECT sum(total_price) AS total_revenue, sum(quantity) AS total_quantity FROM star)
