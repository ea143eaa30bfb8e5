SELECT word,
    count(*) FILTER (written_utc IS NULL OR written_utc < TIMESTAMP '2025-02-17') AS count_at_stop,
    count(*) AS count
FROM {{line_tokens}}
GROUP BY word
