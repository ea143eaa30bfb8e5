-- Every candidate invoice text, from the topic, the file lines and the documents.
SELECT 'topic' AS feed, partition_id, msg_offset, msg_time,
    msg_value IS NULL AS is_tombstone, try(decode(msg_value)) AS body
FROM topic_records
WHERE topic = 'invoices'
UNION ALL BY NAME
SELECT 'line' AS feed, file_name, line_no, landed_at, line_text AS body
FROM invoice_file_lines
UNION ALL BY NAME
SELECT 'array line' AS feed, file_name, line_no, landed_at,
    unnest(json_extract(try_cast(line_text AS JSON), '$[*]'))::VARCHAR AS body
FROM invoice_file_lines
UNION ALL BY NAME
SELECT 'document' AS feed, file_name,
    generate_subscripts(bodies, 1) AS doc_no, unnest(bodies)::VARCHAR AS body
FROM (
    SELECT file_name, try_cast(file_text AS JSON) AS doc,
        CASE
            WHEN json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
                THEN json_extract(doc, '$[*]')
            ELSE [doc]
        END AS bodies
    FROM invoice_documents
)
