-- Max reading per sensor per sliding 15/5-minute window over every timed record.
WITH t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN json_type(doc, '$.Reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(doc, '$.Reading')::VARCHAR AS DOUBLE) END AS Reading, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM sensor_feed)
),
p AS (
  SELECT t.*, time_bucket(INTERVAL 5 MINUTES, event_time) - k * INTERVAL 5 MINUTES AS ws FROM t, range(3) r(k) WHERE event_time IS NOT NULL
)
SELECT msg_key AS SensorID, ws AS window_start, ws + INTERVAL 15 MINUTES AS window_end, max(Reading) AS MaxReading FROM p GROUP BY msg_key, ws
