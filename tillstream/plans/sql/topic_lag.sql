SELECT group_name, topic, partition_id, next_offset AS current_offset, end_offset,
    end_offset - next_offset AS lag,
    count(*) FILTER (msg_offset >= coalesce(next_offset, first_offset)) AS unread
FROM {{group_partitions}}
LEFT JOIN topic_records USING (topic, partition_id)
GROUP BY ALL
