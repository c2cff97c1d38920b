-- Field paths and JSON types in the payloads of each feed, with the records that hold them.
WITH r AS (
  SELECT 'sensor_feed' AS feed, payload FROM (SELECT DISTINCT * FROM sensor_feed)
  UNION ALL SELECT 'trade_feed' AS feed, payload FROM (SELECT DISTINCT * FROM trade_feed)
  UNION ALL SELECT 'invoice_feed' AS feed, payload FROM (SELECT DISTINCT * FROM invoice_feed)
  UNION ALL SELECT 'login_feed' AS feed, payload FROM (SELECT DISTINCT * FROM login_feed)
  UNION ALL SELECT 'impression_feed' AS feed, payload FROM (SELECT DISTINCT * FROM impression_feed)
  UNION ALL SELECT 'click_feed' AS feed, payload FROM (SELECT DISTINCT * FROM click_feed)
),
o AS (
  SELECT feed, row_number() OVER () AS id, payload FROM r WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
),
f AS (
  SELECT feed, o.id AS id, regexp_replace(replace(substr(fullkey, 3), '"', ''), '\[\d+\]', '[]', 'g') AS path, type
  FROM o, json_tree(o.payload) AS j WHERE fullkey <> '$'
)
SELECT feed, path, CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
  WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'decimal' ELSE 'integer' END AS json_type, count(DISTINCT id) AS records
FROM f GROUP BY ALL
