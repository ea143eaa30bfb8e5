SELECT date_trunc('hour', written_utc) AT TIME ZONE 'UTC' AS window_start, word, count(*) AS count
FROM {{line_tokens}}
WHERE written_utc IS NOT NULL
GROUP BY ALL
