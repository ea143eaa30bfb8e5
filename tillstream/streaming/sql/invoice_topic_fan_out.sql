SELECT partition_id, count(*) FILTER (is_object) AS notifications,
    coalesce(sum(len(items)), 0)::BIGINT AS line_items,
    count(*) FILTER (NOT is_object) AS dead_letters,
    coalesce(sum(TotalAmount * 0.2::DOUBLE), 0) AS points
FROM {{decoded_invoices}}
WHERE feed = 'topic'
GROUP BY partition_id
