SELECT topic, partition_id, msg_offset,
    CASE WHEN topic = 'bankbranch' THEN try(decode(coalesce(msg_key, 'null'))) || ':' ELSE '' END
        || try(decode(coalesce(msg_value, 'null'))) AS line
FROM topic_records
