-- Impressions, clicked impressions and click-through rate per campaigner per hour.
WITH i AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.ImpressionID') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.ImpressionID') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.ImpressionID')::VARCHAR END AS ImpressionID, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE json_type(doc, '$.Campaigner') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.Campaigner') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.Campaigner')::VARCHAR END AS Campaigner, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM impression_feed)
),
c AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.ImpressionID') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.ImpressionID') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.ImpressionID')::VARCHAR END AS ImpressionID, CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END AS CreatedTime, CASE WHEN regexp_full_match(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.CreatedTime') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.CreatedTime') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.CreatedTime')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM click_feed)
),
f AS (
  SELECT i.record_id, i.Campaigner, date_trunc('hour', i.event_time) AS hour, EXISTS (SELECT 1 FROM c WHERE c.ImpressionID = i.ImpressionID AND c.event_time BETWEEN i.event_time AND i.event_time + INTERVAL 15 MINUTES) AS clicked FROM i WHERE i.event_time IS NOT NULL
)
SELECT Campaigner, hour, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked,
  count(*) FILTER (WHERE clicked) / count(*) AS ctr FROM f GROUP BY ALL
