SELECT partition_id, msg_offset,
    CASE WHEN is_tombstone THEN 'tombstone' WHEN is_object THEN 'ok' ELSE 'malformed' END AS status,
    InvoiceNumber, CreatedTime, StoreID, PosID, CashierID, CustomerType, CustomerCardNo,
    TotalAmount, NumberOfItems, PaymentMethod, CGST, SGST, CESS, DeliveryType,
    AddressLine, City, State, PinCode, ContactNumber, len(items)::INT AS line_items
FROM {{decoded_invoices}}
WHERE feed = 'topic'
