-- Volume per one-hour window sliding by 15 minutes; every timed trade counts.
WITH t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE json_type(doc, '$.Type') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.Type') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.Type')::VARCHAR END AS Type, CASE WHEN json_type(doc, '$.Amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.Amount')::VARCHAR AS INTEGER) END AS Amount, CASE json_type(doc, '$.BrokerCode') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.BrokerCode') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.BrokerCode')::VARCHAR END AS BrokerCode, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM trade_feed)
),
p AS (
  SELECT t.*, time_bucket(INTERVAL 15 MINUTES, event_time) - k * INTERVAL 15 MINUTES AS ws FROM t, range(4) r(k) WHERE event_time IS NOT NULL
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
  coalesce(sum(CASE WHEN Type = 'BUY' THEN Amount END), 0)::BIGINT AS buy,
  coalesce(sum(CASE WHEN Type = 'SELL' THEN Amount END), 0)::BIGINT AS sell, count(*) AS trades FROM p GROUP BY ws
