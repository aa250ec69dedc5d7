SELECT revenue, orders, lines, quantity,
       CASE WHEN orders > 0 THEN CAST(round(CAST(revenue AS DECIMAL(38, 6)) / orders, 2) AS DECIMAL(20, 2)) END AS avg_order_value
FROM (
    SELECT CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT order_id) AS orders,
           count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM star
    WHERE order_date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31' AND category IN ('Garden', 'Fiery')
)
