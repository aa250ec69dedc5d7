SELECT year, month, revenue, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS growth
FROM (
    SELECT year, month, revenue, lag(revenue) OVER (ORDER BY year, month) AS prev_revenue
    FROM (SELECT year, month, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue FROM star GROUP BY year, month)
)
