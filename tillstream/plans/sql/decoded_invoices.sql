-- The feed texts, decoded by the invoice schema. A number is cast from its JSON spelling, so that
-- quoted text in a number field is null; an array, object or boolean in a string field is nulled.
WITH parsed AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM {{feed_texts}}
)
SELECT * EXCLUDE (body, doc),
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    regexp_replace(doc -> '$.InvoiceNumber', '^[\[{tf].*', 'null') ->> '$' AS InvoiceNumber,
    try_cast(regexp_extract(json_extract(doc, '$.CreatedTime'), '^-?\d+$') AS BIGINT)
        AS CreatedTime,
    regexp_replace(doc -> '$.StoreID', '^[\[{tf].*', 'null') ->> '$' AS StoreID,
    regexp_replace(doc -> '$.PosID', '^[\[{tf].*', 'null') ->> '$' AS PosID,
    regexp_replace(doc -> '$.CashierID', '^[\[{tf].*', 'null') ->> '$' AS CashierID,
    regexp_replace(doc -> '$.CustomerType', '^[\[{tf].*', 'null') ->> '$' AS CustomerType,
    regexp_replace(doc -> '$.CustomerCardNo', '^[\[{tf].*', 'null') ->> '$' AS CustomerCardNo,
    try_cast(json_extract(doc, '$.TotalAmount')::VARCHAR AS DOUBLE) AS TotalAmount,
    try_cast(regexp_extract(json_extract(doc, '$.NumberOfItems'), '^-?\d+$') AS INT)
        AS NumberOfItems,
    regexp_replace(doc -> '$.PaymentMethod', '^[\[{tf].*', 'null') ->> '$' AS PaymentMethod,
    try_cast(json_extract(doc, '$.CGST')::VARCHAR AS DOUBLE) AS CGST,
    try_cast(json_extract(doc, '$.SGST')::VARCHAR AS DOUBLE) AS SGST,
    try_cast(json_extract(doc, '$.CESS')::VARCHAR AS DOUBLE) AS CESS,
    regexp_replace(doc -> '$.DeliveryType', '^[\[{tf].*', 'null') ->> '$' AS DeliveryType,
    regexp_replace(doc -> '$.DeliveryAddress.AddressLine', '^[\[{tf].*', 'null') ->> '$' AS AddressLine,
    regexp_replace(doc -> '$.DeliveryAddress.City', '^[\[{tf].*', 'null') ->> '$' AS City,
    regexp_replace(doc -> '$.DeliveryAddress.State', '^[\[{tf].*', 'null') ->> '$' AS State,
    regexp_replace(doc -> '$.DeliveryAddress.PinCode', '^[\[{tf].*', 'null') ->> '$' AS PinCode,
    regexp_replace(doc -> '$.DeliveryAddress.ContactNumber', '^[\[{tf].*', 'null') ->> '$' AS ContactNumber,
    CASE WHEN json_type(doc, '$.InvoiceLineItems') = 'ARRAY'
        THEN json_extract(doc, '$.InvoiceLineItems[*]') END AS items
FROM parsed
