-- Rows received, surplus copies, and records set aside or loaded, per feed and day of arrival.
WITH r AS (
  SELECT 'sensor_feed' AS feed, timezone('UTC', logged_at)::DATE AS day, n, doc IS NOT NULL AS is_object, coalesce(CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.CreatedTime') = 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.CreatedTime') = 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL, false) AS timed
  FROM (SELECT *, count(*) AS n, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM sensor_feed GROUP BY ALL)
  UNION ALL SELECT 'trade_feed' AS feed, timezone('UTC', logged_at)::DATE AS day, n, doc IS NOT NULL AS is_object, coalesce(CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.CreatedTime') = 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.CreatedTime') = 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL, false) AS timed
  FROM (SELECT *, count(*) AS n, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM trade_feed GROUP BY ALL)
  UNION ALL SELECT 'invoice_feed' AS feed, timezone('UTC', logged_at)::DATE AS day, n, doc IS NOT NULL AS is_object, coalesce(CASE WHEN json_type(doc, '$.CreatedTime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.CreatedTime')::VARCHAR AS BIGINT) END BETWEEN -62135596800000 AND 253402300799999, false) AS timed
  FROM (SELECT *, count(*) AS n, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM invoice_feed GROUP BY ALL)
  UNION ALL SELECT 'login_feed' AS feed, timezone('UTC', logged_at)::DATE AS day, n, doc IS NOT NULL AS is_object, coalesce(CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.created_time') = 'VARCHAR' THEN json_extract_string(doc, '$.created_time') END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.created_time') = 'VARCHAR' THEN json_extract_string(doc, '$.created_time') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL, false) AS timed
  FROM (SELECT *, count(*) AS n, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM login_feed GROUP BY ALL)
  UNION ALL SELECT 'impression_feed' AS feed, timezone('UTC', logged_at)::DATE AS day, n, doc IS NOT NULL AS is_object, coalesce(CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.CreatedTime') = 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.CreatedTime') = 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL, false) AS timed
  FROM (SELECT *, count(*) AS n, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM impression_feed GROUP BY ALL)
  UNION ALL SELECT 'click_feed' AS feed, timezone('UTC', logged_at)::DATE AS day, n, doc IS NOT NULL AS is_object, coalesce(CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.CreatedTime') = 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.CreatedTime') = 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL, false) AS timed
  FROM (SELECT *, count(*) AS n, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM click_feed GROUP BY ALL)
)
SELECT feed, day, sum(n)::BIGINT AS received, sum(n - 1)::BIGINT AS copies, count(*) FILTER (NOT is_object) AS not_object,
  count(*) FILTER (is_object AND NOT timed) AS bad_time, count(*) FILTER (is_object AND timed) AS loaded
FROM r GROUP BY ALL
