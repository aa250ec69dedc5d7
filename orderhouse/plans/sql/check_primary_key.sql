SELECT 'dim_product' AS table_name, CAST(product_sk AS VARCHAR) AS key_value, count(*) AS rows
FROM dim_product GROUP BY product_sk HAVING count(*) > 1 OR product_sk IS NULL
UNION ALL
SELECT 'fact_order_item', key_value, count(*)
FROM (SELECT CASE WHEN order_id IS NOT NULL AND line_id IS NOT NULL
                  THEN CAST(order_id AS VARCHAR) || '/' || CAST(line_id AS VARCHAR) END AS key_value FROM fact)
GROUP BY key_value HAVING count(*) > 1 OR key_value IS NULL
