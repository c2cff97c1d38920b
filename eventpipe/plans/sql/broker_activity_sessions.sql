-- Broker sessions closed after ten minutes without a trade.
WITH t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE json_type(doc, '$.Type') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.Type') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.Type')::VARCHAR END AS Type, CASE WHEN json_type(doc, '$.Amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.Amount')::VARCHAR AS INTEGER) END AS Amount, CASE json_type(doc, '$.BrokerCode') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.BrokerCode') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.BrokerCode')::VARCHAR END AS BrokerCode, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM trade_feed)
),
g AS (
  SELECT *, lag(event_time) OVER (PARTITION BY BrokerCode ORDER BY event_time, record_id) AS prev FROM t WHERE BrokerCode IS NOT NULL AND event_time IS NOT NULL
),
n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 10 MINUTES THEN 1 ELSE 0 END) OVER (PARTITION BY BrokerCode ORDER BY event_time, record_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT BrokerCode, min(event_time) AS session_start, max(event_time) + INTERVAL 10 MINUTES AS session_end, count(*) AS trades,
  coalesce(sum(CASE WHEN Type IN ('BUY', 'SELL') THEN Amount END), 0)::BIGINT AS volume FROM n GROUP BY BrokerCode, sid
