WITH visits AS (
    SELECT customer_card_no, date_trunc('week', sale_day)::DATE AS week
    FROM {{current_invoices}}
    WHERE customer_card_no IS NOT NULL AND created_time > 0
), cohorts AS (
    SELECT customer_card_no, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY min(week)) AS cohort_cards
    FROM visits
    GROUP BY customer_card_no
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT customer_card_no) AS active_cards, cohort_cards,
    active_cards / cohort_cards AS retention
FROM visits JOIN cohorts USING (customer_card_no)
GROUP BY cohort_week, weeks_since, cohort_cards
