SELECT order_date, revenue, baseline_mean, baseline_sd,
       (CAST(revenue AS DOUBLE) - baseline_mean) / baseline_sd AS z
FROM (
    SELECT d.order_date, d.revenue, count(*) AS n,
           avg(CAST(p.revenue AS DOUBLE)) AS baseline_mean, stddev_samp(CAST(p.revenue AS DOUBLE)) AS baseline_sd
    FROM (SELECT order_date, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue FROM star GROUP BY order_date HAVING sum(total_price) IS NOT NULL) d
    JOIN (SELECT order_date, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue FROM star GROUP BY order_date HAVING sum(total_price) IS NOT NULL) p ON p.order_date BETWEEN d.order_date - INTERVAL 28 DAY AND d.order_date - INTERVAL 1 DAY
    GROUP BY d.order_date, d.revenue
) AS b
WHERE n >= 14 AND baseline_sd > 0 AND abs((CAST(revenue AS DOUBLE) - baseline_mean) / baseline_sd) > 3
