-- One row per line item of the current invoices.
SELECT *, unnest(invoice_line_items, recursive := true)
FROM {{current_invoices}}
