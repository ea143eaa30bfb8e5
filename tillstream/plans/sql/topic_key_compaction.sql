SELECT topic, partition_id, hex(msg_key) AS key_hex, msg_offset, hex(msg_value) AS value_hex,
    count(*) OVER same_key AS versions
FROM topic_records
WHERE msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_id, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
