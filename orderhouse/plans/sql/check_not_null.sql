SELECT 'silver_clean' AS table_name, 'sku' AS column_name, count(*) FILTER (WHERE sku IS NULL) AS null_rows FROM silver_clean
UNION ALL
SELECT 'dim_product', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM dim_product
