-- Lasting shifts of each sensor's readings: two sums that never fall below zero, added up record by record.
WITH RECURSIVE t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN json_type(doc, '$.Reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(doc, '$.Reading')::VARCHAR AS DOUBLE) END AS Reading, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM (SELECT DISTINCT * FROM sensor_feed))
),
r AS (
  SELECT record_id, msg_key AS sensor, event_time, row_number() OVER (PARTITION BY msg_key ORDER BY event_time, record_id) AS pos,
         greatest(-5, least(5, Reading - avg(Reading) OVER (PARTITION BY msg_key))) AS d
  FROM t WHERE msg_key IS NOT NULL AND event_time IS NOT NULL AND Reading IS NOT NULL
),
s AS (
  SELECT sensor, pos, greatest(0, d - 1) AS up, greatest(0, -d - 1) AS down FROM r WHERE pos = 1
  UNION ALL
  SELECT r.sensor, r.pos, greatest(0, s.up + r.d - 1), greatest(0, s.down - r.d - 1)
  FROM s JOIN r ON r.sensor = s.sensor AND r.pos = s.pos + 1
),
both_ways AS (
  SELECT sensor, pos, 'up' AS direction, up AS total FROM s UNION ALL SELECT sensor, pos, 'down', down FROM s
),
numbered AS (
  SELECT *, sum((round(total, 6) <= 0)::INT) OVER (PARTITION BY sensor, direction ORDER BY pos) AS run FROM both_ways
)
SELECT sensor, direction, min_by(record_id, pos) AS first_record, min(event_time) AS start_time,
       min(event_time) FILTER (WHERE round(total, 6) > 20) AS detected_time, max(event_time) AS end_time, max(total) AS peak
FROM numbered JOIN r USING (sensor, pos) WHERE round(total, 6) > 0
GROUP BY sensor, direction, run HAVING max(round(total, 6)) > 20
