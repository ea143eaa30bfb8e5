SELECT store_id, date_trunc('month', sale_day)::DATE AS month_start, count(*) AS invoices,
    sum(round(coalesce(total_amount, 0) * 100)::BIGINT)::BIGINT AS total_cents,
    sum(round(coalesce(cgst, 0) * 100)::BIGINT)::BIGINT AS cgst_cents,
    sum(round(coalesce(sgst, 0) * 100)::BIGINT)::BIGINT AS sgst_cents,
    sum(round(coalesce(cess, 0) * 100)::BIGINT)::BIGINT AS cess_cents,
    count(*) - count(total_amount + cgst + sgst + cess) AS incomplete
FROM {{current_invoices}}
GROUP BY ALL
