-- Lifetime spend (items' TotalValue rounded half-up to cents, summed exactly) and reward points per PRIME card.
WITH docs AS (
  SELECT CASE WHEN coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) THEN payload END AS doc
  FROM invoice_feed
),
items AS (
  SELECT doc, unnest(json_extract(doc, '$.InvoiceLineItems[*]')) AS item
  FROM docs WHERE json_type(doc, '$.InvoiceLineItems') = 'ARRAY'
),
prime AS (
  SELECT CASE json_type(doc, '$.CustomerCardNo') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CustomerCardNo') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CustomerCardNo')::VARCHAR END AS CustomerCardNo, CASE WHEN json_type(item, '$.TotalValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(TRY_CAST(json_extract(item, '$.TotalValue')::VARCHAR AS DOUBLE)::VARCHAR AS DECIMAL(18, 2)) END AS cents
  FROM items WHERE (CASE json_type(doc, '$.CustomerType') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CustomerType') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CustomerType')::VARCHAR END) = 'PRIME'
),
totals AS (SELECT CustomerCardNo, sum(cents) AS total FROM prime GROUP BY CustomerCardNo)
SELECT CustomerCardNo, total::DOUBLE AS TotalPurchase, trunc(total * 0.2)::INTEGER AS AggregatedRewards FROM totals
