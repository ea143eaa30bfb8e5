SELECT arrival_id, customer_card_no, store_id, created_time
FROM invoices later
WHERE EXISTS (
    SELECT 1 FROM invoices earlier
    WHERE earlier.customer_card_no = later.customer_card_no
        AND earlier.store_id <> later.store_id
        AND earlier.created_time > 0
        AND later.created_time - earlier.created_time BETWEEN 0 AND 600000
)
