SELECT CAST(row_number() OVER (ORDER BY orders DESC, hour ASC) AS INTEGER) AS rank, *
FROM (
    SELECT hour, count(DISTINCT order_id) AS orders, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue
    FROM star GROUP BY hour
)
ORDER BY rank
LIMIT 5
