, named AS (
    SELECT *, lower(trim(sku)) AS master_sku FROM silver_clean WHERE sku IS NOT NULL
),
texts AS (
    SELECT master_sku, attribute, value, row_number() OVER (PARTITION BY master_sku, attribute ORDER BY count(*) DESC, value) AS place
    FROM (SELECT master_sku, unnest(['size', 'category', 'ingredients', 'product_name']) AS attribute,
                 unnest([size, category, ingredients, product_name]) AS value FROM named)
    WHERE value IS NOT NULL
    GROUP BY master_sku, attribute, value
),
prices AS (
    SELECT master_sku, unit_price, row_number() OVER (PARTITION BY master_sku ORDER BY order_date DESC, count(*) DESC, unit_price) AS place
    FROM named
    WHERE unit_price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY master_sku, order_date, unit_price
)
SELECT n.master_sku, list_sort(list(DISTINCT n.sku)) AS skus,
       (SELECT value FROM texts t WHERE t.master_sku = n.master_sku AND attribute = 'size' AND place = 1) AS size,
       (SELECT value FROM texts t WHERE t.master_sku = n.master_sku AND attribute = 'category' AND place = 1) AS category,
       (SELECT value FROM texts t WHERE t.master_sku = n.master_sku AND attribute = 'ingredients' AND place = 1) AS ingredients,
       (SELECT value FROM texts t WHERE t.master_sku = n.master_sku AND attribute = 'product_name' AND place = 1) AS product_name,
       (SELECT unit_price FROM prices p WHERE p.master_sku = n.master_sku AND place = 1) AS unit_price, count(*) AS lines
FROM named n
GROUP BY n.master_sku
