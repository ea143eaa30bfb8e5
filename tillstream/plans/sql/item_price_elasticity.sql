SELECT item_code, count(*) AS line_items,
    round(regr_slope(ln(item_qty), ln(item_price)), 6) AS elasticity,
    round(regr_intercept(ln(item_qty), ln(item_price)), 6) AS intercept
FROM {{current_line_items}}
WHERE item_code IS NOT NULL AND item_price > 0 AND item_qty > 0
GROUP BY item_code
HAVING count(*) >= 10 AND count(DISTINCT item_price) >= 2
