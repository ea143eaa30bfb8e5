SELECT topic, partition_id, count(*) AS records,
    min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
    end_offset - first_offset - records AS missing_offsets,
    count(*) FILTER (step > 1) AS gaps,
    count(*) - count(msg_value) AS tombstones, count(*) - count(msg_key) AS null_keys,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM (
    SELECT *, msg_offset
        - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS step
    FROM topic_records
)
GROUP BY topic, partition_id
