-- Invoice records after each partition's latest offset logged before 2026-02-15.
WITH f AS (
  SELECT record_id, partition_no, msg_offset, msg_key, payload, timezone('UTC', logged_at) AS logged_at FROM invoice_feed
),
p AS (
  SELECT partition_no, max(msg_offset) AS start_offset FROM f WHERE logged_at < TIMESTAMP '2026-02-15 00:00:00' GROUP BY partition_no
)
SELECT f.* FROM f LEFT JOIN p USING (partition_no) WHERE p.start_offset IS NULL OR f.msg_offset > p.start_offset
