SELECT CAST(row_number() OVER (ORDER BY quantity DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank, *
FROM (
    SELECT category, CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue, count(DISTINCT order_id) AS orders
    FROM star GROUP BY category
)
ORDER BY rank
LIMIT 5
