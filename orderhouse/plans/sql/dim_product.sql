SELECT sku, base_sku, size, unit_price, ingredients, product_name, category, CAST(product_sk AS BIGINT) AS product_sk
FROM dim_product
