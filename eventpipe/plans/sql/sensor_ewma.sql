-- Exponentially smoothed reading per sensor after every record, computed by a recursive scan.
WITH RECURSIVE t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN json_type(doc, '$.Reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(doc, '$.Reading')::VARCHAR AS DOUBLE) END AS Reading, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM (SELECT DISTINCT * FROM sensor_feed))
),
r AS (
  SELECT record_id, msg_key AS sensor, event_time, Reading, row_number() OVER (PARTITION BY msg_key ORDER BY event_time, record_id) AS pos FROM t WHERE msg_key IS NOT NULL AND event_time IS NOT NULL AND Reading IS NOT NULL
),
s AS (
  SELECT sensor, pos, Reading AS smoothed FROM r WHERE pos = 1
  UNION ALL
  SELECT r.sensor, r.pos, 0.2 * r.Reading + 0.8 * s.smoothed FROM s JOIN r ON r.sensor = s.sensor AND r.pos = s.pos + 1
)
SELECT record_id, r.sensor, event_time AS CreatedTime, Reading, smoothed FROM r JOIN s USING (sensor, pos)
