SELECT customer_card_no, arrival_id, delivery_address.*,
    count(DISTINCT delivery_address.pin_code) OVER (PARTITION BY customer_card_no) AS pin_codes
FROM invoices
WHERE customer_card_no IS NOT NULL AND delivery_address IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_card_no ORDER BY created_time DESC NULLS LAST, arrival_id DESC
) = 1
