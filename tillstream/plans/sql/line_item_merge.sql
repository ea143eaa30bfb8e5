WITH loads AS (
    SELECT invoice_number,
        count(DISTINCT date_trunc('month', make_timestamp(epoch_us(landed_at))))::INT AS loads
    FROM invoices
    GROUP BY invoice_number
)
SELECT invoice_number, line_no, arrival_id, item_code, item_qty, total_value, loads
FROM {{invoice_flatten}}
JOIN loads USING (invoice_number)
