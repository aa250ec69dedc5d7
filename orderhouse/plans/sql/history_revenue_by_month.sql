-- variant: with_csv
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM fact
GROUP BY 1, 2
