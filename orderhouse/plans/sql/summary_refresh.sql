-- variant: uncommitted
SELECT year, month, category, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM star
GROUP BY year, month, category
