, sent AS (
    SELECT "timestamp" AS arrived, CASE WHEN coalesce(json_valid(try(decode(value))), false) THEN try(decode(value)) END AS j FROM order_messages
),
arrivals AS (
    SELECT order_id, line_id, min(arrived) AS arrived
    FROM (SELECT TRY_CAST(trunc(TRY_CAST(trim(o) AS DECIMAL(38, 18))) AS BIGINT) AS order_id,
                 TRY_CAST(trunc(TRY_CAST(trim(l) AS DECIMAL(38, 18))) AS BIGINT) AS line_id, arrived
          FROM (SELECT json_extract_string(j, '$.order_id') AS o, json_extract_string(j, '$.line_id') AS l, CAST(arrived AS TIMESTAMPTZ) AS arrived FROM sent
                UNION ALL
                SELECT order_id, line_id, CAST(ingest_time AS TIMESTAMPTZ) FROM bronze_lines))
    GROUP BY order_id, line_id
),
months AS (
    SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
           CAST(date_trunc('month', a.arrived AT TIME ZONE 'UTC') AS DATE) AS arrival_month,
           count(*) AS lines, CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(20, 2)) AS revenue
    FROM fact f
    JOIN arrivals a ON a.order_id = f.order_id AND a.line_id IS NOT DISTINCT FROM f.line_id
    GROUP BY ALL
)
SELECT *, CAST(sum(revenue) OVER (PARTITION BY order_month ORDER BY arrival_month) AS DECIMAL(20, 2)) AS known_revenue
FROM months
