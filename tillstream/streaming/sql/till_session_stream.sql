WITH gaps AS (
    SELECT store_id, pos_id, created_time, total_amount, created_time
        - lag(created_time) OVER (PARTITION BY store_id, pos_id ORDER BY created_time) AS gap
    FROM invoices
    WHERE store_id IS NOT NULL AND pos_id IS NOT NULL AND created_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 900000)
        OVER (PARTITION BY store_id, pos_id ORDER BY created_time) AS session_no
    FROM gaps
)
SELECT store_id, pos_id, min(created_time) AS first_time, max(created_time) AS last_time,
    count(*) AS invoices, coalesce(sum(total_amount), 0) AS revenue
FROM numbered
GROUP BY store_id, pos_id, session_no
