SELECT order_date, category, order_source,
       grouping(order_date) = 1 AS all_dates, grouping(category) = 1 AS all_categories, grouping(order_source) = 1 AS all_sources,
       sum(total_price) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS quantity,
       round(sum(total_price)::DECIMAL(20, 2)::DOUBLE / count(DISTINCT order_id) + 1e-9, 2) AS avg_order_value
FROM fact JOIN (SELECT DISTINCT ON (product_sk) product_sk, category FROM dim_product) USING (product_sk)
     LEFT JOIN order_channels USING (order_id)
GROUP BY CUBE (order_date, category, order_source)
