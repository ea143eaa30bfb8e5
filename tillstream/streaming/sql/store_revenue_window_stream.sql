SELECT store_id, date_trunc('hour', epoch_ms(created_time)) AT TIME ZONE 'UTC' AS window_start,
    count(*) AS invoices, coalesce(sum(total_amount), 0) AS revenue
FROM invoices
WHERE abs(created_time::HUGEINT * 1000 - epoch_us(landed_at)) <= 86400000000
GROUP BY ALL
