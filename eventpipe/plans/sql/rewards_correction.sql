-- PRIME cards whose purchases over all deliveries differ from those over the earliest delivery of each invoice number.
WITH docs AS (
  SELECT record_id, logged_at,
         CASE WHEN coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) THEN payload END AS doc
  FROM invoice_feed
),
fields AS (
  SELECT record_id, logged_at, doc,
         CASE json_type(doc, '$.InvoiceNumber') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.InvoiceNumber') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.InvoiceNumber')::VARCHAR END AS number,
         CASE json_type(doc, '$.CustomerCardNo') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CustomerCardNo') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CustomerCardNo')::VARCHAR END AS CustomerCardNo
  FROM docs
),
placed AS (
  SELECT *, number IS NULL OR row_number() OVER (PARTITION BY number ORDER BY logged_at, record_id) = 1 AS kept FROM fields
),
items AS (
  SELECT CustomerCardNo, kept, unnest(json_extract(doc, '$.InvoiceLineItems[*]')) AS item FROM placed
  WHERE json_type(doc, '$.InvoiceLineItems') = 'ARRAY' AND json_extract_string(doc, '$.CustomerType') = 'PRIME'
),
sums AS (
  SELECT CustomerCardNo, coalesce(sum(cents), 0) AS published, coalesce(sum(cents) FILTER (WHERE kept), 0) AS due
  FROM (SELECT *, CASE WHEN json_type(item, '$.TotalValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(TRY_CAST(json_extract(item, '$.TotalValue')::VARCHAR AS DOUBLE)::VARCHAR AS DECIMAL(18, 2)) END AS cents FROM items)
  GROUP BY CustomerCardNo
)
SELECT CustomerCardNo, published::DOUBLE AS published_purchase, due::DOUBLE AS due_purchase,
       trunc(published * 0.2)::INTEGER AS published_points, trunc(due * 0.2)::INTEGER AS due_points,
       trunc(due * 0.2)::INTEGER - trunc(published * 0.2)::INTEGER AS correction
FROM sums WHERE published <> due
