SELECT arrival_id, landed_at, invoice_number, total_amount
FROM invoices
WHERE invoice_number IS NULL OR arrival_id IN (
    SELECT first_copy FROM (
        SELECT min(arrival_id) AS first_copy, * EXCLUDE (arrival_id, landed_at)
        FROM invoices
        GROUP BY ALL
    )
)
