, positions AS (
    SELECT topic, "partition", max(committed_offset) AS committed FROM consumer_offsets WHERE group_id = 'lake-bronze-loader' GROUP BY ALL
),
neighbours AS (
    SELECT m.topic, m."partition", m."timestamp" AS next_time, m."offset" - 1 AS last_missing, p.committed,
           lag(m."timestamp") OVER w AS previous_time,
           coalesce(lag(m."offset") OVER w + 1, least(m."offset", p.committed)) AS first_missing
    FROM order_messages m
    LEFT JOIN positions p ON p.topic = m.topic AND p."partition" = m."partition"
    WINDOW w AS (PARTITION BY m.topic, m."partition" ORDER BY m."offset", m."timestamp")
)
SELECT topic, "partition", first_missing, last_missing, last_missing - first_missing + 1 AS missing,
       CASE WHEN committed IS NULL THEN last_missing - first_missing + 1
            ELSE greatest(0, last_missing - greatest(first_missing, committed) + 1) END AS unread, previous_time, next_time
FROM neighbours
WHERE first_missing <= last_missing
