SELECT "partition", "offset", "timestamp", value_text, reason
FROM (
    SELECT m."partition", m."offset", m."timestamp", decode(m.value) AS value_text,
        CASE WHEN NOT coalesce(json_valid(decode(m.value)), false) OR json_type(decode(m.value)) <> 'OBJECT' THEN 'unparseable'
             WHEN json_extract_string(decode(m.value), '$.order_id') IS NULL
                  OR json_extract_string(decode(m.value), '$.order_id') IN ('NaN', '"NaN"') THEN 'no_order_id'
        END AS reason
    FROM order_messages m
)
WHERE reason IS NOT NULL
