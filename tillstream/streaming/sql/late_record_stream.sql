SELECT *, (epoch_us(high_water) - epoch_us(msg_time)) // 1000 AS late_ms
FROM (
    SELECT topic, partition_id, msg_offset, msg_time, max(msg_time) OVER (
        PARTITION BY topic, partition_id ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_water
    FROM topic_records
)
WHERE epoch_us(high_water) - epoch_us(msg_time) > 600000000
