SELECT group_name, topic, partition_id, msg_offset, msg_time,
    hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM {{group_partitions}}
JOIN topic_records USING (topic, partition_id)
WHERE msg_offset >= coalesce(next_offset, first_offset)
