-- Flat line items decoded back from their Avro messages: the flat rows with the card number after the customer type.
WITH docs AS (
  SELECT CASE WHEN coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) THEN payload END AS doc
  FROM invoice_feed
),
items AS (
  SELECT doc, unnest(json_extract(doc, '$.InvoiceLineItems[*]')) AS item
  FROM docs WHERE json_type(doc, '$.InvoiceLineItems') = 'ARRAY'
)
SELECT CASE json_type(doc, '$.InvoiceNumber') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.InvoiceNumber') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.InvoiceNumber')::VARCHAR END AS InvoiceNumber,
       CASE WHEN json_type(doc, '$.CreatedTime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.CreatedTime')::VARCHAR AS BIGINT) END AS CreatedTime,
       CASE json_type(doc, '$.StoreID') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.StoreID') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.StoreID')::VARCHAR END AS StoreID,
       CASE json_type(doc, '$.PosID') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.PosID') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.PosID')::VARCHAR END AS PosID,
       CASE json_type(doc, '$.CustomerType') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CustomerType') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CustomerType')::VARCHAR END AS CustomerType,
       CASE json_type(doc, '$.CustomerCardNo') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CustomerCardNo') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CustomerCardNo')::VARCHAR END AS CustomerCardNo,
       CASE json_type(doc, '$.PaymentMethod') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.PaymentMethod') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.PaymentMethod')::VARCHAR END AS PaymentMethod,
       CASE json_type(doc, '$.DeliveryType') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.DeliveryType') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.DeliveryType')::VARCHAR END AS DeliveryType,
       CASE json_type(doc, '$.DeliveryAddress.City') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.DeliveryAddress.City') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.DeliveryAddress.City')::VARCHAR END AS City,
       CASE json_type(doc, '$.DeliveryAddress.State') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.DeliveryAddress.State') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.DeliveryAddress.State')::VARCHAR END AS State,
       CASE json_type(doc, '$.DeliveryAddress.PinCode') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.DeliveryAddress.PinCode') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.DeliveryAddress.PinCode')::VARCHAR END AS PinCode,
       CASE json_type(item, '$.ItemCode') WHEN 'VARCHAR' THEN json_extract_string(item, '$.ItemCode') WHEN 'NULL' THEN NULL ELSE json_extract(item, '$.ItemCode')::VARCHAR END AS ItemCode,
       CASE json_type(item, '$.ItemDescription') WHEN 'VARCHAR' THEN json_extract_string(item, '$.ItemDescription') WHEN 'NULL' THEN NULL ELSE json_extract(item, '$.ItemDescription')::VARCHAR END AS ItemDescription,
       CASE WHEN json_type(item, '$.ItemPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(item, '$.ItemPrice')::VARCHAR AS DOUBLE) END AS ItemPrice,
       CASE WHEN json_type(item, '$.ItemQty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(item, '$.ItemQty')::VARCHAR AS INTEGER) END AS ItemQty,
       CASE WHEN json_type(item, '$.TotalValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(item, '$.TotalValue')::VARCHAR AS DOUBLE) END AS TotalValue
FROM items
