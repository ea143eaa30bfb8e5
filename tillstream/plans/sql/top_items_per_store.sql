SELECT store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY units DESC, item_code))::INT AS item_rank,
    item_code, units, revenue
FROM (
    SELECT store_id, item_code, coalesce(sum(item_qty), 0)::BIGINT AS units,
        coalesce(sum(total_value), 0) AS revenue
    FROM {{current_line_items}}
    WHERE item_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY item_rank <= 10
