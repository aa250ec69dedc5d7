SELECT "partition", "offset", order_id, line_id, event_time, "timestamp" AS broker_time,
       CAST(epoch_us("timestamp") - epoch_us(event_time) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM (
    SELECT *,
        timezone('UTC', CAST(day AS TIMESTAMP)
            + to_seconds(CAST(split_part(t, ':', 1) AS INTEGER) * 3600
                         + CAST(split_part(t, ':', 2) AS INTEGER) * 60
                         + coalesce(TRY_CAST(nullif(split_part(t, ':', 3), '') AS INTEGER), 0))) AS event_time
    FROM (
        SELECT m."partition", m."offset", m."timestamp",
            CASE WHEN json_type(o.j, '$.order_id') = 'DOUBLE' AND json_extract_string(o.j, '$.order_id') = 'NaN'
                 THEN '"NaN"' ELSE json_extract_string(o.j, '$.order_id') END AS order_id,
            CASE WHEN json_type(o.j, '$.line_id') = 'DOUBLE' AND json_extract_string(o.j, '$.line_id') = 'NaN'
                 THEN '"NaN"' ELSE json_extract_string(o.j, '$.line_id') END AS line_id,
            CASE WHEN regexp_full_match(translate(json_extract_string(o.j, '$.order_date'), './', '--'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN CAST(try_strptime(translate(json_extract_string(o.j, '$.order_date'), './', '--'), '%d-%m-%Y') AS DATE) END AS day,
            CASE WHEN regexp_full_match(json_extract_string(o.j, '$.order_time'), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?')
                 THEN json_extract_string(o.j, '$.order_time') END AS t
        FROM order_messages m,
             LATERAL (SELECT CASE WHEN coalesce(json_valid(try(decode(m.value))), false)
                                   AND json_type(try(decode(m.value))) = 'OBJECT'
                                  THEN try(decode(m.value)) END AS j) o
    )
    WHERE day IS NOT NULL AND t IS NOT NULL
)
WHERE epoch_us("timestamp") - epoch_us(event_time) > CAST(86400000000 AS BIGINT)
