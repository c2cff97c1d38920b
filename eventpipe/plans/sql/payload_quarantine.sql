-- Every distinct record of the six feeds whose payload is not exactly one JSON object.
WITH rows AS (
  SELECT 'sensor_feed' AS feed, * FROM (SELECT DISTINCT * FROM sensor_feed)
  UNION ALL SELECT 'trade_feed', * FROM (SELECT DISTINCT * FROM trade_feed)
  UNION ALL SELECT 'invoice_feed', * FROM (SELECT DISTINCT * FROM invoice_feed)
  UNION ALL SELECT 'login_feed', * FROM (SELECT DISTINCT * FROM login_feed)
  UNION ALL SELECT 'impression_feed', * FROM (SELECT DISTINCT * FROM impression_feed)
  UNION ALL SELECT 'click_feed', * FROM (SELECT DISTINCT * FROM click_feed)
)
SELECT feed, record_id, partition_no, msg_offset FROM rows
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
