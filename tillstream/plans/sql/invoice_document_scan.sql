SELECT file_name, (CASE WHEN is_object THEN doc_no ELSE 0 END)::INT AS doc_no,
    is_object AS readable,
    InvoiceNumber, CreatedTime, StoreID, TotalAmount, City,
    (CASE WHEN is_object THEN coalesce(len(items), 0) END)::INT AS line_items
FROM {{decoded_invoices}}
WHERE feed = 'document'
