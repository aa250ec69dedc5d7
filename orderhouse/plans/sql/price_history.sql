SELECT sku, unit_price, min(order_date) AS first_date, max(order_date) AS last_date, count(*) AS lines
FROM silver_clean
WHERE sku IS NOT NULL AND unit_price IS NOT NULL AND order_date IS NOT NULL
GROUP BY sku, unit_price
