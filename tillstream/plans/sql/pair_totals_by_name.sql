SELECT name, count(*) AS pairs, sum(number)::DECIMAL(38, 0) AS total,
    min(number) AS lowest, max(number) AS highest
FROM {{parse_pairs}}
WHERE status = 'ok'
GROUP BY name
