WITH numbered AS (SELECT * FROM {{decoded_invoices}} WHERE InvoiceNumber IS NOT NULL),
files AS (
    SELECT InvoiceNumber AS invoice_number, count(*) AS copies,
        last(TotalAmount ORDER BY landed_at, file_name, line_no) AS file_total
    FROM numbered WHERE feed = 'line' GROUP BY ALL
), messages AS (
    SELECT InvoiceNumber AS invoice_number, count(*) AS copies,
        last(TotalAmount ORDER BY msg_time, partition_id, msg_offset) AS topic_total
    FROM numbered WHERE feed = 'topic' GROUP BY ALL
)
SELECT invoice_number,
    coalesce(files.copies, 0) AS file_copies, coalesce(messages.copies, 0) AS topic_copies,
    file_total, topic_total,
    CASE
        WHEN messages.copies IS NULL THEN 'file_only'
        WHEN files.copies IS NULL THEN 'topic_only'
        WHEN file_total IS NULL AND topic_total IS NULL THEN 'match'
        WHEN abs(file_total - topic_total) <= 0.005 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM files FULL JOIN messages USING (invoice_number)
