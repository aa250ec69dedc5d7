SELECT d.order_date,
       CAST(sum(s.total_price) AS DECIMAL(20, 2)) AS revenue_7d,
       count(DISTINCT s.order_id) AS orders_7d
FROM (SELECT DISTINCT order_date FROM star) d
JOIN star s ON s.order_date BETWEEN d.order_date - INTERVAL 6 DAY AND d.order_date
GROUP BY d.order_date
