WITH cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
    FROM {{upload_fields}}
), judged AS (
    SELECT file_name, column_no,
        regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL AS is_int,
        regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_double,
        regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS is_timestamp
    FROM cells
    WHERE line_no <> 1 AND text IS NOT NULL
), typed AS (
    SELECT file_name, column_no, count(*) AS filled,
        CASE
            WHEN bool_and(is_int) THEN 'int'
            WHEN bool_and(is_bigint) THEN 'bigint'
            WHEN bool_and(is_double) THEN 'double'
            WHEN bool_and(is_timestamp) THEN 'timestamp'
        END AS narrowest
    FROM judged
    GROUP BY column_no, ROLLUP (file_name)
)
SELECT header.file_name, header.column_no::INT AS column_no,
    coalesce(header.text, '') AS column_name,
    coalesce(own.filled, 0) AS filled,
    coalesce(own.narrowest, 'string') AS file_type,
    coalesce(overall.narrowest, 'string') AS folder_type
FROM cells header
LEFT JOIN typed own ON own.column_no = header.column_no AND own.file_name = header.file_name
LEFT JOIN typed overall ON overall.column_no = header.column_no AND overall.file_name IS NULL
WHERE header.line_no = 1
