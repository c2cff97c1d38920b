-- Buy and sell totals and trade count per broker per 15-minute window, late trades dropped.
WITH t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE json_type(doc, '$.Type') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.Type') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.Type')::VARCHAR END AS Type, CASE WHEN json_type(doc, '$.Amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.Amount')::VARCHAR AS INTEGER) END AS Amount, CASE json_type(doc, '$.BrokerCode') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.BrokerCode') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.BrokerCode')::VARCHAR END AS BrokerCode, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM trade_feed)
),
arrivals AS (
  SELECT logged_at, max(event_time) AS max_ts FROM t GROUP BY logged_at
),
marks AS (
  SELECT logged_at, max(max_ts) OVER (ORDER BY logged_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTES AS wm FROM arrivals
),
kept AS (
  SELECT t.*, time_bucket(INTERVAL 15 MINUTES, t.event_time) AS ws FROM t JOIN marks USING (logged_at) WHERE t.event_time IS NOT NULL AND (wm IS NULL OR time_bucket(INTERVAL 15 MINUTES, t.event_time) + INTERVAL 15 MINUTES > wm)
)
SELECT BrokerCode, ws AS window_start, ws + INTERVAL 15 MINUTES AS window_end,
  coalesce(sum(CASE WHEN Type = 'BUY' THEN Amount END), 0)::BIGINT AS TotalBuy,
  coalesce(sum(CASE WHEN Type = 'SELL' THEN Amount END), 0)::BIGINT AS TotalSell, count(*) AS trades
FROM kept GROUP BY BrokerCode, ws
