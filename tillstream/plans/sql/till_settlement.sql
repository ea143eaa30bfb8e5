SELECT store_id, pos_id, sale_day, count(*) AS invoices,
    count(*) FILTER (total_amount < 0) AS refunds,
    coalesce(sum(total_amount) FILTER (method = 'cash'), 0) AS cash,
    coalesce(sum(total_amount) FILTER (method = 'card'), 0) AS card,
    coalesce(sum(total_amount) FILTER (method = 'wallet'), 0) AS wallet,
    coalesce(sum(total_amount) FILTER (method NOT IN ('cash', 'card', 'wallet')), 0) AS other
FROM (SELECT *, coalesce(lower(trim(payment_method, ' ')), '') AS method FROM {{current_invoices}})
GROUP BY ALL
