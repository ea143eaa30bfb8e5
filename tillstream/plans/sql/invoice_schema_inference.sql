WITH objects AS (
    SELECT landed_at, try_cast(line_text AS JSON) AS doc
    FROM invoice_file_lines
    WHERE json_type(doc) = 'OBJECT'
), nodes AS (
    SELECT replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
        CASE
            WHEN node.type = 'UBIGINT' AND try_cast(node.atom AS BIGINT) IS NULL THEN 'DOUBLE'
            WHEN node.type = 'UBIGINT' THEN 'BIGINT'
            ELSE nullif(node.type, 'NULL')
        END AS kind,
        landed_at
    FROM objects, json_tree(doc) node
    WHERE node.fullkey <> '$'
)
SELECT path,
    CASE
        WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        ELSE 'string'
    END AS inferred_type,
    count(kind) AS occurrences, min(landed_at) AS first_seen
FROM nodes
GROUP BY path
