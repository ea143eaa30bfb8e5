SELECT * FROM {{invoice_flatten_backfill}}
WHERE arrival_id IN (SELECT arrival_id FROM {{current_invoices}})
