-- Per distinct impression, its first click within 15 minutes and click count.
WITH i AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.ImpressionID') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.ImpressionID') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.ImpressionID')::VARCHAR END AS ImpressionID, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE json_type(doc, '$.Campaigner') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.Campaigner') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.Campaigner')::VARCHAR END AS Campaigner, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM impression_feed)
),
c AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.ImpressionID') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.ImpressionID') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.ImpressionID')::VARCHAR END AS ImpressionID, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM click_feed)
),
f AS (
  SELECT * FROM i WHERE ImpressionID IS NOT NULL AND event_time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ImpressionID ORDER BY logged_at, record_id) = 1
),
j AS (
  SELECT f.ImpressionID, f.Campaigner, f.event_time AS ImpressionTime, min(c.event_time) AS first_click, count(c.event_time) AS clicks FROM f LEFT JOIN c ON c.ImpressionID = f.ImpressionID AND c.event_time BETWEEN f.event_time AND f.event_time + INTERVAL 15 MINUTES GROUP BY ALL
)
SELECT *, (epoch_us(first_click) - epoch_us(ImpressionTime)) // 1000000 AS seconds_to_click FROM j
