SELECT column_name, normalised, count(*) AS variants, CAST(sum(lines) AS BIGINT) AS lines,
       arg_min(raw, (-lines, raw)) AS most_common
FROM (
    SELECT column_name, lower(trim(raw)) AS normalised, raw, count(*) AS lines
    FROM (
        SELECT 'sku' AS column_name, sku AS raw FROM silver_clean
        UNION ALL SELECT 'category', category FROM silver_clean
        UNION ALL SELECT 'size', size FROM silver_clean
    )
    WHERE raw IS NOT NULL
    GROUP BY column_name, normalised, raw
)
GROUP BY column_name, normalised
HAVING count(*) > 1
