SELECT CASE grouping(state_name, city, pin_code)
        WHEN 0 THEN 'pin' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all'
    END AS level,
    state_name, city, pin_code,
    count(DISTINCT invoice_number) AS invoices, count(*) AS line_items,
    coalesce(sum(total_value), 0) AS revenue
FROM (
    SELECT delivery_address.*, invoice_number, total_value
    FROM {{current_line_items}}
    WHERE delivery_address IS NOT NULL
)
GROUP BY ROLLUP (state_name, city, pin_code)
HAVING count(*) > 0
