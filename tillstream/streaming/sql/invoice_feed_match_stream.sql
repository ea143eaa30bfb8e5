WITH numbered AS (SELECT * FROM {{decoded_invoices}} WHERE InvoiceNumber IS NOT NULL)
SELECT sent.partition_id, sent.msg_offset, line.file_name, line.line_no,
    sent.InvoiceNumber AS invoice_number,
    floor((epoch_us(line.landed_at) - epoch_us(sent.msg_time)) / 1000)::BIGINT AS delay_ms
FROM (SELECT * FROM numbered WHERE feed = 'topic') sent
LEFT JOIN (SELECT * FROM numbered WHERE feed = 'line') line
    ON line.InvoiceNumber = sent.InvoiceNumber
    AND abs(epoch_us(line.landed_at) - epoch_us(sent.msg_time)) <= 172800000000
