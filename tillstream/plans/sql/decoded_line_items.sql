-- One row per line item of the decoded invoices.
SELECT *,
    regexp_replace(item -> '$.ItemCode', '^[\[{tf].*', 'null') ->> '$' AS ItemCode,
    regexp_replace(item -> '$.ItemDescription', '^[\[{tf].*', 'null') ->> '$' AS ItemDescription,
    try_cast(json_extract(item, '$.ItemPrice')::VARCHAR AS DOUBLE) AS ItemPrice,
    try_cast(regexp_extract(json_extract(item, '$.ItemQty'), '^-?\d+$') AS BIGINT) AS ItemQty,
    try_cast(json_extract(item, '$.TotalValue')::VARCHAR AS DOUBLE) AS TotalValue
FROM (SELECT * EXCLUDE (items), unnest(items) AS item FROM {{decoded_invoices}})
