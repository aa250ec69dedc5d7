SELECT order_id, line_id, 'product_sk' AS key_column, CAST(product_sk AS BIGINT) AS key_value
FROM fact
WHERE product_sk IS NOT NULL AND product_sk NOT IN (SELECT product_sk FROM dim_product)
