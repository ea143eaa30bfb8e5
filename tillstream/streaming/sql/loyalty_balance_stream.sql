SELECT CustomerCardNo AS customer_card_no, count(*) AS invoices,
    coalesce(sum(TotalAmount * 0.2::DOUBLE), 0) AS balance
FROM (
    SELECT * FROM {{decoded_invoices}}
    WHERE feed = 'topic' AND InvoiceNumber IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY InvoiceNumber ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC
    ) = 1
)
WHERE CustomerCardNo IS NOT NULL
GROUP BY ALL
