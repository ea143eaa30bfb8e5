WITH starts AS (
    SELECT partition_id, coalesce(
        max(msg_offset) FILTER (msg_time < TIMESTAMPTZ '2025-03-01 00:00:00+00') + 1,
        min(msg_offset)
    ) AS start_offset
    FROM topic_records
    WHERE topic = 'invoices'
    GROUP BY partition_id
)
SELECT partition_id, start_offset,
    count(*) FILTER (msg_offset < start_offset) AS skipped,
    count(*) FILTER (msg_offset >= start_offset) AS records,
    coalesce(sum(len(items)) FILTER (msg_offset >= start_offset), 0)::BIGINT AS line_items
FROM {{decoded_invoices}}
JOIN starts USING (partition_id)
GROUP BY ALL
