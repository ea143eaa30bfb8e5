WITH daily AS (
    SELECT item_code, sale_day, item_price
    FROM {{current_line_items}}
    WHERE item_code IS NOT NULL AND item_price IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY item_code, sale_day, item_price
    QUALIFY row_number()
        OVER (PARTITION BY item_code, sale_day ORDER BY count(*) DESC, item_price) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY sale_day)
        - row_number() OVER (PARTITION BY item_code, item_price ORDER BY sale_day) AS island
    FROM daily
)
SELECT item_code, min(sale_day) AS valid_from,
    lead(min(sale_day)) OVER (PARTITION BY item_code ORDER BY min(sale_day)) AS valid_to,
    item_price, count(*) AS selling_days
FROM islands
GROUP BY item_code, item_price, island
