SELECT CASE
        WHEN contains(name, '''') AND NOT contains(name, '"')
            THEN format('("{}", {})', name, number)
        ELSE format('(''{}'', {})', name, number)
    END AS line
FROM {{parse_pairs}}
WHERE status = 'ok'
