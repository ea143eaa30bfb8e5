SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType,
    City, State, PinCode, ItemCode, ItemDescription, ItemPrice, ItemQty, TotalValue
FROM {{decoded_line_items}}
WHERE feed IN ('line', 'array line')
