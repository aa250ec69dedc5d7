, own AS (
    SELECT TRY_CAST(trunc(TRY_CAST(trim(order_id) AS DECIMAL(38, 18))) AS BIGINT) AS order_id,
           TRY_CAST(trunc(TRY_CAST(trim(line_id) AS DECIMAL(38, 18))) AS BIGINT) AS line_id, sku,
           CASE WHEN regexp_full_match(translate(order_date, './', '--'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(translate(order_date, './', '--'), '%d-%m-%Y') AS DATE) END AS clean_day,
           coalesce(clean_day, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                    THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END) AS day,
           CASE WHEN regexp_full_match(order_time, '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?')
                THEN CAST(regexp_extract(order_time, '^([0-9]+):([0-9]+)', 1) AS INTEGER) * 100
                   + CAST(regexp_extract(order_time, '^([0-9]+):([0-9]+)', 2) AS INTEGER) END AS minute,
           TRY_CAST(trim(total_price) AS DECIMAL(10, 2)) AS total_price
    FROM deduplicated
),
orders AS (
    SELECT order_id, CASE WHEN count(DISTINCT day) = 1 THEN min(day) END AS day, CASE WHEN count(DISTINCT minute) = 1 THEN min(minute) END AS minute
    FROM own
    GROUP BY order_id
)
SELECT l.order_id, l.line_id,
       CASE WHEN l.clean_day IS NULL THEN 'bad_date' WHEN l.minute IS NULL THEN 'bad_time' ELSE 'no_product' END AS reason,
       coalesce(l.day, o.day) AS order_date, coalesce(l.minute, o.minute) AS time_id, l.total_price,
       coalesce(l.day, o.day) IS NOT NULL AND coalesce(l.minute, o.minute) IS NOT NULL AND l.sku IS NOT NULL AS recovered
FROM own l
JOIN orders o ON o.order_id = l.order_id
WHERE l.clean_day IS NULL OR l.minute IS NULL OR l.sku IS NULL
