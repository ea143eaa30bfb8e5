-- The distinct item codes of each current invoice.
SELECT DISTINCT invoice_number, item_code
FROM {{current_line_items}}
WHERE item_code IS NOT NULL
