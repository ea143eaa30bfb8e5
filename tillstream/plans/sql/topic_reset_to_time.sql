WITH marked AS (
    SELECT *, msg_time < TIMESTAMPTZ '2025-03-01 00:00:00+00' AS is_older FROM topic_records
), starts AS (
    SELECT topic, partition_id,
        coalesce(min(msg_offset) FILTER (NOT is_older), max(msg_offset) + 1) AS start_offset
    FROM marked
    GROUP BY ALL
)
SELECT topic, partition_id, start_offset,
    count(*) FILTER (msg_offset >= start_offset) AS pending,
    count(*) FILTER (msg_offset >= start_offset AND is_older) AS pending_older
FROM marked JOIN starts USING (topic, partition_id)
GROUP BY ALL
