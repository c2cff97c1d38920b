-- Silences over 30 minutes between consecutive distinct reading times of a sensor.
WITH t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN json_type(doc, '$.Reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(doc, '$.Reading')::VARCHAR AS DOUBLE) END AS Reading, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM sensor_feed)
),
u AS (
  SELECT DISTINCT msg_key AS sensor, event_time FROM t WHERE msg_key IS NOT NULL AND event_time IS NOT NULL
),
g AS (
  SELECT sensor, lag(event_time) OVER (PARTITION BY sensor ORDER BY event_time) AS gap_start, event_time AS gap_end FROM u
)
SELECT sensor, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes FROM g
WHERE gap_end - gap_start > INTERVAL 30 MINUTES
