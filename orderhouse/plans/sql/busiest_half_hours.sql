, placed AS (
    SELECT order_date, order_id, coalesce(quantity, 0) AS quantity,
           (order_date - DATE '2000-01-01') * 1440 + time_id // 100 * 60 + time_id % 100 AS minute
    FROM fact
),
spans AS (
    SELECT s.order_date, s.minute, sum(p.quantity) AS quantity, count(*) AS lines, count(DISTINCT p.order_id) AS orders
    FROM (SELECT DISTINCT order_date, minute FROM placed) s
    JOIN placed p ON p.minute BETWEEN s.minute AND s.minute + 29
    GROUP BY s.order_date, s.minute
)
SELECT order_date, CAST(minute % 1440 // 60 * 100 + minute % 60 AS INTEGER) AS start_time_id, CAST(quantity AS BIGINT) AS quantity, lines, orders
FROM (SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY quantity DESC, minute) AS place FROM spans)
WHERE place = 1
