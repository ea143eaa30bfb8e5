SELECT line_id, topic,
    CASE WHEN topic = 'bankbranch' THEN split_part(line_text, ':', 1) END AS key,
    CASE WHEN topic = 'bankbranch' THEN substr(line_text, strpos(line_text, ':') + 1)
        ELSE line_text END AS value
FROM producer_lines
WHERE topic <> 'bankbranch' OR contains(line_text, ':')
