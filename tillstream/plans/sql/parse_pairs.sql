SELECT line_text, parts[1] AS name,
    CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+')
        THEN try_cast(parts[2] AS BIGINT) END AS number,
    CASE
        WHEN len(parts) < 2 THEN 'no_number'
        WHEN number IS NULL THEN 'bad_number'
        ELSE 'ok'
    END AS status
FROM (SELECT line_text, string_split(line_text, ' ') AS parts FROM pair_lines)
