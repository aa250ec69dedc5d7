SELECT revenue, orders,
       CASE WHEN orders > 0 THEN CAST(round(CAST(revenue AS DECIMAL(38, 6)) / orders, 2) AS DECIMAL(20, 2)) END AS avg_order_value
FROM (SELECT CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT order_id) AS orders FROM star)
