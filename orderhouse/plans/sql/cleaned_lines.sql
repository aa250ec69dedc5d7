-- Cleaned order lines, product dimension and order-line fact, rebuilt from
-- the raw tables order_messages and bronze_lines.
WITH messages AS (
    SELECT try(decode(value)) AS j
    FROM order_messages
),
objects AS (
    SELECT CASE WHEN coalesce(json_valid(j), false) AND json_type(j) = 'OBJECT' THEN j END AS j
    FROM messages
),
ingested AS (
    SELECT
        CASE WHEN json_type(j, '$.line_id') = 'DOUBLE' AND json_extract_string(j, '$.line_id') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.line_id') END AS line_id,
        CASE WHEN json_type(j, '$.order_id') = 'DOUBLE' AND json_extract_string(j, '$.order_id') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.order_id') END AS order_id,
        CASE WHEN json_type(j, '$.sku') = 'DOUBLE' AND json_extract_string(j, '$.sku') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.sku') END AS sku,
        CASE WHEN json_type(j, '$.quantity') = 'DOUBLE' AND json_extract_string(j, '$.quantity') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.quantity') END AS quantity,
        CASE WHEN json_type(j, '$.order_date') = 'DOUBLE' AND json_extract_string(j, '$.order_date') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.order_date') END AS order_date,
        CASE WHEN json_type(j, '$.order_time') = 'DOUBLE' AND json_extract_string(j, '$.order_time') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.order_time') END AS order_time,
        CASE WHEN json_type(j, '$.unit_price') = 'DOUBLE' AND json_extract_string(j, '$.unit_price') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.unit_price') END AS unit_price,
        CASE WHEN json_type(j, '$.total_price') = 'DOUBLE' AND json_extract_string(j, '$.total_price') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.total_price') END AS total_price,
        CASE WHEN json_type(j, '$.size') = 'DOUBLE' AND json_extract_string(j, '$.size') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.size') END AS size,
        CASE WHEN json_type(j, '$.category') = 'DOUBLE' AND json_extract_string(j, '$.category') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.category') END AS category,
        CASE WHEN json_type(j, '$.ingredients') = 'DOUBLE' AND json_extract_string(j, '$.ingredients') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.ingredients') END AS ingredients,
        CASE WHEN json_type(j, '$.product_name') = 'DOUBLE' AND json_extract_string(j, '$.product_name') = 'NaN' THEN '"NaN"' ELSE json_extract_string(j, '$.product_name') END AS product_name,
        TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingest_time
    FROM objects
),
bronze AS (
    SELECT line_id, order_id, sku, quantity, order_date, order_time, unit_price, total_price, size, category, ingredients, product_name, CAST(ingest_time AS TIMESTAMPTZ) AS ingest_time FROM bronze_lines
    UNION ALL
    SELECT * FROM ingested
),
deduplicated AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, line_id
            ORDER BY sku NULLS LAST, quantity NULLS LAST, order_date NULLS LAST, order_time NULLS LAST, unit_price NULLS LAST, total_price NULLS LAST, size NULLS LAST, category NULLS LAST, ingredients NULLS LAST, product_name NULLS LAST, ingest_time NULLS LAST
        ) AS rn
        FROM bronze
        WHERE order_id IS NOT NULL
    )
    WHERE rn = 1
),
silver AS (
    SELECT
        TRY_CAST(trunc(TRY_CAST(trim(line_id) AS DECIMAL(38, 18))) AS BIGINT) AS line_id,
        TRY_CAST(trunc(TRY_CAST(trim(order_id) AS DECIMAL(38, 18))) AS BIGINT) AS order_id,
        sku,
        TRY_CAST(trunc(TRY_CAST(trim(quantity) AS DECIMAL(38, 18))) AS INTEGER) AS quantity,
        CASE WHEN regexp_full_match(translate(order_date, './', '--'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN CAST(try_strptime(translate(order_date, './', '--'), '%d-%m-%Y') AS DATE) END AS order_date,
        order_time,
        TRY_CAST(trim(unit_price) AS DECIMAL(8, 2)) AS unit_price,
        TRY_CAST(trim(total_price) AS DECIMAL(10, 2)) AS total_price,
        size, category, ingredients, product_name, ingest_time
    FROM deduplicated
),
silver_clean AS (
    SELECT * FROM silver WHERE order_id IS NOT NULL
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_time, '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?')
             THEN CAST(regexp_extract(order_time, '^([0-9]+):([0-9]+)', 1) AS INTEGER) * 100
                + CAST(regexp_extract(order_time, '^([0-9]+):([0-9]+)', 2) AS INTEGER) END AS time_id
    FROM silver_clean
),
catalog AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sku
            ORDER BY base_sku NULLS LAST, size NULLS LAST, unit_price NULLS LAST, ingredients NULLS LAST,
                     product_name NULLS LAST, category NULLS LAST
        ) AS rn
        FROM (
            SELECT sku, regexp_replace(sku, '_(s|m|l|xl|xxl)$', '') AS base_sku, size, unit_price,
                   ingredients, product_name, category
            FROM silver_clean
            WHERE sku IS NOT NULL
        )
    )
    WHERE rn = 1
),
dim_product AS (
    SELECT *,
        xor(list_reduce(
              list_prepend(4294967295::BIGINT, list_transform(range(length(sku) * 8),
                lambda i: ((ascii(substr(sku, i // 8 + 1, 1)) >> (i % 8)) & 1)::BIGINT)),
              lambda c, b: xor(c >> 1, (xor(c, b) & 1) * 3988292384)),
            4294967295) AS product_sk
    FROM catalog
),
fact AS (
    SELECT t.order_id, t.line_id, t.order_date,
        CAST(year(t.order_date) * 10000 + month(t.order_date) * 100 + day(t.order_date) AS INTEGER) AS date_id,
        t.time_id, p.product_sk, t.quantity, t.unit_price, t.total_price
    FROM timed t
    JOIN (SELECT sku, product_sk FROM dim_product) p ON p.sku = t.sku
    WHERE t.order_date IS NOT NULL AND t.time_id IS NOT NULL
),
star AS (
    SELECT f.*,
        CAST(year(f.order_date) AS INTEGER) AS year,
        CAST(month(f.order_date) AS INTEGER) AS month,
        CAST(quarter(f.order_date) AS INTEGER) AS quarter,
        CAST(isodow(f.order_date) AS INTEGER) AS weekday_num,
        dayname(f.order_date) AS weekday_name,
        CAST(f.time_id // 100 AS INTEGER) AS hour,
        CASE WHEN f.time_id // 100 BETWEEN 5 AND 10 THEN 'Breakfast'
             WHEN f.time_id // 100 BETWEEN 11 AND 15 THEN 'Lunch'
             WHEN f.time_id // 100 BETWEEN 16 AND 21 THEN 'Dinner'
             ELSE 'Late-night' END AS timeslot,
        d.sku, d.base_sku, d.size, d.product_name, d.category
    FROM fact f
    JOIN dim_product d ON d.product_sk = f.product_sk
)
