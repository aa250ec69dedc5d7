SELECT lines_per_order, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(20, 2)) AS revenue
FROM (
    SELECT order_id, count(*) AS lines_per_order, sum(total_price) AS revenue
    FROM star WHERE order_id IS NOT NULL GROUP BY order_id
)
GROUP BY lines_per_order
