SELECT a.base_sku AS product_a, b.base_sku AS product_b, count(*) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(DISTINCT order_id) FROM star WHERE order_id IS NOT NULL AND base_sku IS NOT NULL) AS support
FROM (SELECT DISTINCT order_id, base_sku FROM star WHERE order_id IS NOT NULL AND base_sku IS NOT NULL) a
JOIN (SELECT DISTINCT order_id, base_sku FROM star WHERE order_id IS NOT NULL AND base_sku IS NOT NULL) b
  ON a.order_id = b.order_id AND a.base_sku < b.base_sku
GROUP BY a.base_sku, b.base_sku
HAVING count(*) >= 20
