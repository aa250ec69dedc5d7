SELECT m."partition", max(c.committed_offset) AS committed_offset,
       count(*) FILTER (WHERE c.committed_offset IS NULL OR m."offset" >= c.committed_offset) AS pending,
       min(m."timestamp") FILTER (WHERE c.committed_offset IS NULL OR m."offset" >= c.committed_offset) AS oldest_pending
FROM order_messages m
LEFT JOIN (
    SELECT "partition", max(committed_offset) AS committed_offset
    FROM consumer_offsets
    WHERE group_id = 'lake-bronze-loader' AND topic = 'order-lines'
    GROUP BY "partition"
) c ON c."partition" = m."partition"
WHERE m.topic = 'order-lines'
GROUP BY m."partition"
