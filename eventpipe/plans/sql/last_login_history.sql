-- Versions of each user's last-login value as logins arrive.
WITH l AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, logged_at, is_object, doc, CASE json_type(doc, '$.created_time') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.created_time') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.created_time')::VARCHAR END AS created_time, CASE json_type(doc, '$.login_id') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.login_id') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.login_id')::VARCHAR END AS login_id, CASE WHEN regexp_full_match(CASE json_type(doc, '$.created_time') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.created_time') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.created_time')::VARCHAR END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(CASE json_type(doc, '$.created_time') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.created_time') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.created_time')::VARCHAR END, '%Y-%m-%d %H:%M:%S') END AS event_time FROM (SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object, CASE WHEN CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END THEN payload END AS doc FROM login_feed)
),
u AS (
  SELECT login_id, user_name, timezone('UTC', last_login) AS last_login FROM user_accounts
),
k AS (
  SELECT l.login_id, l.record_id, l.logged_at, l.event_time, u.last_login AS stored FROM l JOIN u USING (login_id) WHERE l.event_time IS NOT NULL
),
p AS (
  SELECT *, max(event_time) OVER (PARTITION BY login_id ORDER BY logged_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM k
),
c AS (
  SELECT login_id, record_id, logged_at, event_time FROM p WHERE greatest(prior, stored) IS NULL OR event_time > greatest(prior, stored)
),
v AS (
  SELECT login_id, row_number() OVER (PARTITION BY login_id ORDER BY logged_at, record_id) AS version, event_time AS last_login, logged_at AS valid_from FROM c
),
a AS (
  SELECT login_id, 0 AS version, last_login, NULL::TIMESTAMP AS valid_from FROM u UNION ALL SELECT * FROM v
)
SELECT login_id, version::INTEGER AS version, last_login, valid_from, lead(valid_from) OVER (PARTITION BY login_id ORDER BY version) AS valid_to FROM a
