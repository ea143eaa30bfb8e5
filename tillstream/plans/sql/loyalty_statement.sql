SELECT invoice_number, customer_card_no, row_number() OVER ledger AS entry_no,
    total_amount * 0.2::DOUBLE AS points, sum(total_amount * 0.2::DOUBLE) OVER ledger AS balance
FROM {{current_invoices}}
WHERE customer_card_no IS NOT NULL AND total_amount IS NOT NULL
WINDOW ledger AS (PARTITION BY customer_card_no ORDER BY created_time NULLS FIRST, arrival_id)
