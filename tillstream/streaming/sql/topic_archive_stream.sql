SELECT topic, make_timestamp(epoch_us(msg_time))::DATE AS msg_day, count(*) AS records,
    count(*) - count(msg_value) AS tombstones, count(DISTINCT partition_id) AS partitions,
    coalesce(sum(octet_length(msg_key)), 0)::BIGINT AS key_bytes,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_records
GROUP BY ALL
