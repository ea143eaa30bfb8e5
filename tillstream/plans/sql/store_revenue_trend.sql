WITH daily AS (
    SELECT store_id, sale_day, coalesce(sum(total_amount), 0) AS revenue
    FROM {{current_invoices}}
    GROUP BY ALL
)
SELECT today.store_id, today.sale_day, today.revenue,
    sum(past.revenue) FILTER (today.sale_day - past.sale_day < 7) / 7 AS average_7d,
    sum(past.revenue) FILTER (today.sale_day - past.sale_day = 7) AS week_before
FROM daily today
JOIN daily past ON past.store_id = today.store_id AND today.sale_day - past.sale_day BETWEEN 0 AND 7
GROUP BY today.store_id, today.sale_day, today.revenue
