, typed_messages AS (
    SELECT "timestamp", j FROM (SELECT "timestamp", try(decode(value)) AS j FROM order_messages)
    WHERE CASE WHEN coalesce(json_valid(j), false) THEN json_type(j) = 'OBJECT' ELSE false END
),
fields AS (
    SELECT "timestamp", field, json_type(j, '$."' || field || '"') AS found
    FROM (SELECT *, unnest(list_distinct(json_keys(j))) AS field FROM typed_messages)
    UNION ALL
    SELECT "timestamp", field, 'ABSENT'
    FROM (SELECT *, unnest(['line_id', 'order_id', 'sku', 'quantity', 'order_date', 'order_time', 'unit_price',
                            'total_price', 'size', 'category', 'ingredients', 'product_name']) AS field FROM typed_messages)
    WHERE NOT list_contains(json_keys(j), field)
)
SELECT field,
       CASE found WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
                  WHEN 'ARRAY' THEN 'array' WHEN 'ABSENT' THEN 'absent' ELSE 'number' END AS json_type,
       field IN ('line_id', 'order_id', 'sku', 'quantity', 'order_date', 'order_time', 'unit_price',
                 'total_price', 'size', 'category', 'ingredients', 'product_name') AS in_schema,
       count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM fields
GROUP BY ALL
