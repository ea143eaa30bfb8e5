SELECT arrival_id, generate_subscripts(invoice_line_items, 1)::INT AS line_no,
    invoice_number, created_time, store_id, pos_id, customer_type, payment_method, delivery_type,
    delivery_address.city, delivery_address.state_name, delivery_address.pin_code,
    unnest(invoice_line_items, recursive := true), epoch_ms(created_time)::DATE AS sale_day
FROM invoices
