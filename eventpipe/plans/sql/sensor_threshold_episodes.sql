-- Runs of consecutive readings above 50 per sensor.
WITH t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN json_type(doc, '$.Reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(doc, '$.Reading')::VARCHAR AS DOUBLE) END AS Reading, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM (SELECT DISTINCT * FROM sensor_feed))
),
r AS (
  SELECT msg_key AS sensor, record_id, event_time, Reading, Reading > 50.0 AS hit FROM t WHERE msg_key IS NOT NULL AND event_time IS NOT NULL AND Reading IS NOT NULL
),
g AS (
  SELECT *, lag(hit) OVER (PARTITION BY sensor ORDER BY event_time, record_id) AS prev_hit FROM r
),
n AS (
  SELECT *, sum(CASE WHEN hit AND NOT coalesce(prev_hit, false) THEN 1 ELSE 0 END) OVER (PARTITION BY sensor ORDER BY event_time, record_id ROWS UNBOUNDED PRECEDING) AS ep FROM g
)
SELECT sensor, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings, max(Reading) AS peak FROM n WHERE hit GROUP BY sensor, ep
