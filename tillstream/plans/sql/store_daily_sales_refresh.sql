SELECT store_id, sale_day, count(*) AS invoices, coalesce(sum(total_amount), 0) AS revenue,
    count(DISTINCT customer_card_no) AS cards
FROM {{current_invoices}}
GROUP BY ALL
