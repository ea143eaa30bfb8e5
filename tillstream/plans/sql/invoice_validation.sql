WITH lines AS (
    SELECT arrival_id, count(*) AS line_count, sum(total_value) AS line_total,
        bool_or(
            item_code IS NULL OR item_price IS NULL OR item_qty IS NULL OR total_value IS NULL
            OR abs(item_price * item_qty - total_value) > 0.005
        ) AS has_bad_line
    FROM (SELECT arrival_id, unnest(invoice_line_items, recursive := true) FROM invoices)
    GROUP BY arrival_id
), judged AS (
    SELECT arrival_id, invoice_number, concat_ws(',',
        CASE WHEN invoice_number IS NULL THEN 'no_number' END,
        CASE WHEN coalesce(created_time, 0) <= 0 THEN 'no_time' END,
        CASE WHEN line_count IS NULL THEN 'no_items' END,
        CASE WHEN has_bad_line THEN 'bad_line' END,
        CASE WHEN number_of_items IS DISTINCT FROM coalesce(line_count, 0) THEN 'bad_count' END,
        CASE WHEN total_amount IS NULL OR abs(total_amount - coalesce(line_total, 0)) > 0.005
            THEN 'bad_total' END
    ) AS reasons
    FROM invoices LEFT JOIN lines USING (arrival_id)
)
SELECT arrival_id, invoice_number, reasons = '' AS valid, reasons FROM judged
