SELECT year, month, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM star
GROUP BY year, month
