-- Distinct known users and login records per UTC day.
WITH l AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.created_time') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.created_time') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.created_time')::VARCHAR END AS created_time, CASE json_type(doc, '$.login_id') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.login_id') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.login_id')::VARCHAR END AS login_id, CASE WHEN regexp_full_match(CASE json_type(doc, '$.created_time') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.created_time') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.created_time')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.created_time') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.created_time') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.created_time')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM login_feed)
),
u AS (
  SELECT login_id, user_name, timezone('UTC', last_login) AS last_login FROM user_accounts
),
k AS (
  SELECT l.* FROM l JOIN u USING (login_id) WHERE l.event_time IS NOT NULL
)
SELECT event_time::DATE AS day, count(DISTINCT login_id) AS users, count(*) AS logins FROM k GROUP BY ALL
