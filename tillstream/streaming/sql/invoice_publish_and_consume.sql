SELECT invoice_number, count(*) AS messages,
    coalesce(sum(len(invoice_line_items)), 0)::BIGINT AS line_items,
    count(*) AS notifications,
    coalesce(sum(list_sum([item.item_qty FOR item IN invoice_line_items])), 0)::BIGINT AS units,
    arg_max_null(total_amount * 0.2::DOUBLE, arrival_id) FILTER (invoice_number IS NOT NULL)
        AS last_points
FROM invoices
GROUP BY ALL
