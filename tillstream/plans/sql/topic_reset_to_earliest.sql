SELECT group_name, topic, partition_id, next_offset AS old_position, first_offset AS new_position,
    count(*) AS pending, count(*) FILTER (msg_offset < next_offset) AS reread
FROM {{group_partitions}}
JOIN topic_records USING (topic, partition_id)
GROUP BY ALL
