SELECT partition_id, msg_offset, InvoiceNumber, CustomerCardNo, TotalAmount,
    TotalAmount * 0.2::DOUBLE AS EarnedLoyaltyPoints
FROM {{decoded_invoices}}
WHERE feed = 'topic'
