SELECT window_utc AT TIME ZONE 'UTC' AS window_start, ItemCode AS item_code, count(*) AS line_items,
    coalesce(sum(try_cast(ItemQty AS INT)), 0)::BIGINT AS units
FROM (
    SELECT ItemCode, ItemQty,
        time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(msg_time)))
            - to_hours(unnest([0, 6, 12, 18])) AS window_utc
    FROM {{decoded_line_items}}
    WHERE feed = 'topic' AND ItemCode IS NOT NULL
)
GROUP BY ALL
