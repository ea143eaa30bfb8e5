SELECT group_name, topic, partition_id, next_offset AS old_position, new_position,
    count(*) FILTER (msg_offset >= new_position) AS pending
FROM (
    SELECT *, least(greatest(next_offset - 2, first_offset), end_offset) AS new_position
    FROM {{group_partitions}}
    WHERE next_offset IS NOT NULL
)
JOIN topic_records USING (topic, partition_id)
GROUP BY ALL
