WITH runs AS (
    SELECT file_name,
        CASE WHEN min(landed_at) < TIMESTAMPTZ '2025-02-17 00:00:00+00' THEN 1 ELSE 2 END AS run_no
    FROM invoice_file_lines
    GROUP BY file_name
)
SELECT file_name, run_no, count(*) AS line_items, sum(TotalValue) AS total_value
FROM {{decoded_line_items}}
JOIN runs USING (file_name)
WHERE feed IN ('line', 'array line')
GROUP BY ALL
