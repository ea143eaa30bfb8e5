-- Every token of every text line, empty ones included.
SELECT channel_name, make_timestamp(epoch_us(written_at)) AS written_utc,
    unnest(string_split(line_text, ' ')) AS word
FROM text_lines
