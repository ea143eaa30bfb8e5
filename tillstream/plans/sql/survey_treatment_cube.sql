SELECT grouping(country, age_band, no_employees)::INT AS rolled_up, country, age_band, no_employees,
    count(*) AS responses,
    count(*) FILTER (treatment IN ('Yes', 'No')) AS answered,
    count(*) FILTER (treatment = 'Yes') AS treated,
    treated / nullif(answered, 0) AS treated_rate
FROM (
    SELECT DISTINCT *,
        CASE WHEN age < 40 THEN 'under_40' WHEN age >= 40 THEN '40_plus' END AS age_band
    FROM survey_responses
)
GROUP BY CUBE (country, age_band, no_employees)
HAVING count(*) > 0
