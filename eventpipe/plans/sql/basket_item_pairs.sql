-- Pairs of products bought together in at least five invoices.
WITH v AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.InvoiceNumber') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.InvoiceNumber') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.InvoiceNumber')::VARCHAR END AS InvoiceNumber, CASE WHEN json_type(doc, '$.CreatedTime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.CreatedTime')::VARCHAR AS BIGINT) END AS CreatedTime, CASE json_type(doc, '$.StoreID') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.StoreID') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.StoreID')::VARCHAR END AS StoreID, CASE json_type(doc, '$.PosID') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.PosID') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.PosID')::VARCHAR END AS PosID, CASE json_type(doc, '$.CustomerType') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CustomerType') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CustomerType')::VARCHAR END AS CustomerType, CASE json_type(doc, '$.CustomerCardNo') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CustomerCardNo') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CustomerCardNo')::VARCHAR END AS CustomerCardNo, CASE WHEN json_type(doc, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(doc, '$.TotalAmount')::VARCHAR AS DOUBLE) END AS TotalAmount, CASE WHEN json_type(doc, '$.NumberOfItems') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.NumberOfItems')::VARCHAR AS INTEGER) END AS NumberOfItems, CASE json_type(doc, '$.PaymentMethod') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.PaymentMethod') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.PaymentMethod')::VARCHAR END AS PaymentMethod, CASE json_type(doc, '$.DeliveryType') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.DeliveryType') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.DeliveryType')::VARCHAR END AS DeliveryType FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM invoice_feed)
),
e AS (
  SELECT * FROM v WHERE InvoiceNumber IS NOT NULL QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY logged_at, record_id) = 1
),
i AS (
  SELECT e.InvoiceNumber, CASE json_type(e.doc, '$.DeliveryAddress.State') WHEN 'VARCHAR' THEN json_extract_string(e.doc, '$.DeliveryAddress.State') WHEN 'NULL' THEN NULL ELSE json_extract(e.doc, '$.DeliveryAddress.State')::VARCHAR END AS State, CASE json_type(it, '$.ItemCode') WHEN 'VARCHAR' THEN json_extract_string(it, '$.ItemCode') WHEN 'NULL' THEN NULL ELSE json_extract(it, '$.ItemCode')::VARCHAR END AS ItemCode, CASE WHEN json_type(it, '$.TotalValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(it, '$.TotalValue')::VARCHAR AS DOUBLE) END AS TotalValue FROM e, unnest(CASE WHEN json_type(e.doc, '$.InvoiceLineItems') = 'ARRAY' THEN json_extract(e.doc, '$.InvoiceLineItems[*]') END) AS u(it)
),
b AS (
  SELECT DISTINCT InvoiceNumber, ItemCode FROM i WHERE ItemCode IS NOT NULL
)
SELECT x.ItemCode AS item_a, y.ItemCode AS item_b, count(*) AS invoices FROM b x JOIN b y
  ON x.InvoiceNumber = y.InvoiceNumber AND x.ItemCode < y.ItemCode GROUP BY ALL HAVING count(*) >= 5
