SELECT order_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 2)) AS cumulative_revenue
FROM (SELECT order_date, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue FROM star GROUP BY order_date)
