-- Each CSV line as a list of unquoted fields, in which empty ones are null.
SELECT file_name, line_no,
    regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))*') AS quotes_closed,
    [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ] AS fields
FROM survey_csv_lines
