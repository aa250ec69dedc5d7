SELECT CAST(row_number() OVER (ORDER BY quantity DESC NULLS LAST, sku ASC) AS INTEGER) AS rank, *
FROM (
    SELECT sku, min(product_name) AS product_name, CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue
    FROM star GROUP BY sku
)
ORDER BY rank
LIMIT 10
