-- What compaction must preserve; the number of files that it writes is its own choice.
SELECT date_trunc('week', make_timestamp(epoch_us(landed_at)))::DATE AS week_start,
    count(DISTINCT file_name) AS source_files, count(*) AS lines,
    sum(strlen(line_text))::BIGINT AS text_bytes
FROM invoice_file_lines
WHERE line_text <> ''
GROUP BY ALL
