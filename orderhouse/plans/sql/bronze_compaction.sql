, days AS (
    SELECT CAST(CAST(ingest_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS ingest_date, b AS line
    FROM (SELECT b, b.ingest_time AS ingest_time FROM bronze_lines b)
)
SELECT ingest_date, count(*) AS rows, count(DISTINCT line) AS distinct_rows, CAST(1 AS BIGINT) AS files
FROM days
GROUP BY ingest_date
