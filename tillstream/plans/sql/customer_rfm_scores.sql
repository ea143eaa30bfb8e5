SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_card_no, max(sale_day) AS last_day, count(*) AS invoices,
        sum(round(coalesce(total_amount, 0) * 100)::BIGINT)::BIGINT AS spend_cents
    FROM {{current_invoices}}
    WHERE customer_card_no IS NOT NULL AND created_time IS NOT NULL
    GROUP BY ALL
)
