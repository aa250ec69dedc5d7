SELECT order_id, line_id, count(*) AS copies,
       count(DISTINCT (sku, quantity, order_date, order_time, unit_price, total_price, size, category, ingredients, product_name)) AS payloads
FROM bronze
WHERE order_id IS NOT NULL
GROUP BY order_id, line_id
HAVING count(DISTINCT (sku, quantity, order_date, order_time, unit_price, total_price, size, category, ingredients, product_name)) > 1
