-- Readings on an even 15-minute grid, interpolated across gaps of at most six hours.
WITH t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN json_type(doc, '$.Reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(doc, '$.Reading')::VARCHAR AS DOUBLE) END AS Reading, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM sensor_feed)
),
r AS (
  SELECT DISTINCT partition_no, msg_offset, msg_key AS sensor, event_time, Reading FROM t
  WHERE msg_key IS NOT NULL AND event_time IS NOT NULL AND Reading IS NOT NULL
),
a AS (
  SELECT sensor, epoch_us(event_time) AS t0, avg(Reading) AS v0 FROM r GROUP BY ALL
),
s AS (
  SELECT *, lead(t0) OVER w AS t1, lead(v0) OVER w AS v1 FROM a WINDOW w AS (PARTITION BY sensor ORDER BY t0)
),
g AS (
  SELECT *, unnest(range((t0 // 900000000 + 1) * 900000000, t1, 900000000)) AS grid FROM s WHERE t1 - t0 <= 21600000000
)
SELECT sensor, make_timestamp(t0) AS "time", v0 AS value, false AS interpolated FROM s WHERE t0 % 900000000 = 0
UNION ALL SELECT sensor, make_timestamp(grid), v0 + (v1 - v0) * ((grid - t0) / (t1 - t0)), true FROM g
