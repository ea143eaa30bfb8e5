WITH centred AS (
    SELECT invoice_number, store_id, total_amount,
        median(total_amount) OVER (PARTITION BY store_id) AS store_median
    FROM {{current_invoices}}
    WHERE store_id IS NOT NULL AND total_amount IS NOT NULL
), scaled AS (
    SELECT *, median(abs(total_amount - store_median)) OVER (PARTITION BY store_id) AS store_mad
    FROM centred
)
SELECT *, (total_amount - store_median) / store_mad AS score
FROM scaled
WHERE store_mad <> 0 AND abs(score) > 10
