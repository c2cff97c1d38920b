-- Distinct sensor records late for every sliding window they belong to.
WITH t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN json_type(doc, '$.Reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(doc, '$.Reading')::VARCHAR AS DOUBLE) END AS Reading, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM (SELECT DISTINCT * FROM sensor_feed))
),
arrivals AS (
  SELECT logged_at, max(event_time) AS max_ts FROM t GROUP BY logged_at
),
marks AS (
  SELECT logged_at, max(max_ts) OVER (ORDER BY logged_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTES AS wm FROM arrivals
)
SELECT record_id, msg_key AS sensor, event_time AS CreatedTime, logged_at, wm AS watermark FROM t JOIN marks USING (logged_at)
WHERE event_time IS NOT NULL AND time_bucket(INTERVAL 5 MINUTES, event_time) + INTERVAL 15 MINUTES <= wm
