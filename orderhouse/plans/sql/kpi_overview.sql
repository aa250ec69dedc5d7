SELECT revenue, orders, lines, quantity,
       CASE WHEN orders > 0 THEN CAST(round(CAST(revenue AS DECIMAL(38, 6)) / orders, 2) AS DECIMAL(20, 2)) END AS avg_order_value,
       CASE WHEN orders > 0 THEN CAST(lines AS DOUBLE) / orders END AS lines_per_order,
       first_date, last_date
FROM (
    SELECT CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT order_id) AS orders,
           count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM star
)
