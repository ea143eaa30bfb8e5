WITH log AS (
    SELECT * FROM topic_records WHERE topic = 'bankbranch'
), committed AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits
    WHERE group_name = 'atm-app' AND topic = 'bankbranch'
    GROUP BY ALL
), starts AS (
    SELECT unnest([1, 2, 3]) AS run_no, partition_id, end_offset,
        unnest([
            coalesce(next_offset, first_offset), first_offset, greatest(end_offset - 2, first_offset)
        ]) AS start_offset
    FROM (
        SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
        FROM log
        GROUP BY ALL
    )
    LEFT JOIN committed USING (partition_id)
)
SELECT run_no, starts.partition_id, start_offset, end_offset - start_offset AS lag,
    count(msg_offset) AS records, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM starts
LEFT JOIN log ON log.partition_id = starts.partition_id AND msg_offset >= start_offset
GROUP BY ALL
