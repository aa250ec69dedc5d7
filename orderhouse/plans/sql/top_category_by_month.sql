SELECT year, month, category, revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS rn
    FROM (SELECT year, month, category, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue FROM star GROUP BY year, month, category)
)
WHERE rn = 1
