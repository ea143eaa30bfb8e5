SELECT file_name,
    count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') <> '') AS records,
    count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') = '') AS blank_lines
FROM survey_csv_lines
GROUP BY ROLLUP (file_name)
