SELECT order_id, line_id, sku, quantity, unit_price, total_price,
       CAST(unit_price * quantity AS DECIMAL(19, 2)) AS expected,
       CAST(total_price - CAST(unit_price * quantity AS DECIMAL(19, 2)) AS DECIMAL(20, 2)) AS difference
FROM silver_clean
WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL
  AND total_price <> CAST(unit_price * quantity AS DECIMAL(19, 2))
