SELECT order_channel, order_source, sum(total_price) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM fact LEFT JOIN order_channels USING (order_id)
GROUP BY ALL
