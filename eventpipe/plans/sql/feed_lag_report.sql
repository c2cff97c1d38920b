-- Arrival lag per feed and event day: records, over 30 minutes late, early, and the largest lag.
WITH rows AS (
  SELECT 'sensor_feed' AS feed, '$.CreatedTime' AS path, * FROM (SELECT DISTINCT * FROM sensor_feed)
  UNION ALL SELECT 'trade_feed', '$.CreatedTime', * FROM (SELECT DISTINCT * FROM trade_feed)
  UNION ALL SELECT 'invoice_feed', '$.CreatedTime', * FROM (SELECT DISTINCT * FROM invoice_feed)
  UNION ALL SELECT 'login_feed', '$.created_time', * FROM (SELECT DISTINCT * FROM login_feed)
  UNION ALL SELECT 'impression_feed', '$.CreatedTime', * FROM (SELECT DISTINCT * FROM impression_feed)
  UNION ALL SELECT 'click_feed', '$.CreatedTime', * FROM (SELECT DISTINCT * FROM click_feed)
),
docs AS (
  SELECT feed, path, timezone('UTC', logged_at) AS logged_at,
         CASE WHEN coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) THEN payload END AS doc
  FROM rows
),
texts AS (
  SELECT feed, logged_at,
         CASE json_type(doc, path) WHEN 'VARCHAR' THEN json_extract_string(doc, path) WHEN 'NULL' THEN NULL
              ELSE json_extract(doc, path)::VARCHAR END AS txt,
         json_type(doc, path) IN ('BIGINT', 'UBIGINT') AS whole
  FROM docs
),
timed AS (
  SELECT feed, logged_at,
         CASE WHEN feed = 'invoice_feed' THEN CASE WHEN whole AND TRY_CAST(txt AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                                                   THEN make_timestamp(TRY_CAST(txt AS BIGINT) * 1000) END
              WHEN regexp_full_match(txt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(txt, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM texts
),
lags AS (
  SELECT feed, CAST(ts AS DATE) AS day, floor((epoch_us(logged_at) - epoch_us(ts)) / 1000000)::BIGINT AS lag
  FROM timed WHERE ts IS NOT NULL
)
SELECT feed, day, count(*) AS records, count(*) FILTER (WHERE lag > 1800) AS late_30m,
       count(*) FILTER (WHERE lag < 0) AS early, max(lag) AS max_lag_s
FROM lags GROUP BY feed, day
