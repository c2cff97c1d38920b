-- Readings more than four deviations from their sensor's preceding-hour mean.
WITH t AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN json_type(doc, '$.Reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(doc, '$.Reading')::VARCHAR AS DOUBLE) END AS Reading, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM (SELECT DISTINCT * FROM sensor_feed))
),
r AS (
  SELECT record_id, msg_key AS sensor, event_time, Reading FROM t WHERE msg_key IS NOT NULL AND event_time IS NOT NULL AND Reading IS NOT NULL
),
w AS (
  SELECT r.*, count(b.Reading) AS n, avg(b.Reading) AS mean, stddev_pop(b.Reading) AS sd FROM r LEFT JOIN r b ON b.sensor = r.sensor AND b.event_time >= r.event_time - INTERVAL 60 MINUTES AND b.event_time < r.event_time GROUP BY ALL
)
SELECT record_id, sensor, event_time AS CreatedTime, Reading, mean, sd, (Reading - mean) / sd AS z FROM w
WHERE n >= 10 AND sd > 0 AND abs(Reading - mean) > 4 * sd
