SELECT arrival_id, line_no, line.item_code, item_price, item_qty,
    listing.item_code IS NOT NULL AS listed, category, list_price,
    (list_price - item_price) * item_qty AS discount
FROM {{invoice_flatten_backfill}} line
LEFT JOIN item_catalog listing ON listing.item_code = line.item_code
