-- The last arrival of each invoice number, with its UTC sale day.
SELECT *, epoch_ms(created_time)::DATE AS sale_day
FROM invoices
WHERE invoice_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY arrival_id DESC) = 1
