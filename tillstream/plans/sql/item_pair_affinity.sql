WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_code) AS holding,
        count(DISTINCT invoice_number) OVER () AS all_baskets
    FROM {{basket_items}}
)
SELECT a.item_code AS item_a, b.item_code AS item_b, count(*) AS baskets,
    baskets / a.holding AS confidence_ab, baskets / b.holding AS confidence_ba,
    baskets * a.all_baskets / (a.holding * b.holding) AS lift
FROM items a JOIN items b ON a.invoice_number = b.invoice_number AND a.item_code < b.item_code
GROUP BY a.item_code, b.item_code, a.holding, b.holding, a.all_baskets
HAVING count(*) >= 3
