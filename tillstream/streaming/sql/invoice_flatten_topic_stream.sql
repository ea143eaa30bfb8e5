SELECT InvoiceNumber, CreatedTime, PosID, CustomerType, PaymentMethod, DeliveryType,
    City, State, PinCode, ItemCode, ItemDescription, ItemPrice,
    try_cast(ItemQty AS INT) AS ItemQty, TotalValue
FROM {{decoded_line_items}}
WHERE feed = 'topic'
