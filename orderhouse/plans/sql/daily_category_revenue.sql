SELECT order_date, category, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM star
GROUP BY order_date, category
