SELECT weekday_num, hour, count(DISTINCT order_id) AS orders, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue
FROM star
GROUP BY weekday_num, hour
