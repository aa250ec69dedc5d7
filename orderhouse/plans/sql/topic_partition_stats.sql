SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values
FROM order_messages
GROUP BY topic, "partition"
