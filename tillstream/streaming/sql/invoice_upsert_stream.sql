SELECT invoice_number, arrival_id, created_time, store_id, payment_method, total_amount,
    coalesce(len(invoice_line_items), 0)::INT AS line_items,
    count(*) OVER versions AS arrivals, min(landed_at) OVER versions AS first_landed_at
FROM invoices
WHERE invoice_number IS NOT NULL
WINDOW versions AS (PARTITION BY invoice_number)
QUALIFY arrival_id = max(arrival_id) OVER versions
