SELECT base_sku, min(product_name) AS product_name, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM star
GROUP BY base_sku
