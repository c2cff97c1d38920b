-- Hourly totals, added up from the 15-minute windows without late trades.
WITH raw AS (
  SELECT record_id, timezone('UTC', logged_at) AS logged_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS doc
  FROM trade_feed
), decoded AS (
  SELECT record_id, logged_at,
         CASE WHEN json_type(doc, '$.CreatedTime') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(doc, '$.CreatedTime'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(json_extract_string(doc, '$.CreatedTime'), '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN json_type(doc, '$.Type') = 'VARCHAR' THEN json_extract_string(doc, '$.Type')
              WHEN json_type(doc, '$.Type') <> 'NULL' THEN json_extract(doc, '$.Type')::VARCHAR END AS typ,
         CASE WHEN json_type(doc, '$.Amount') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(doc, '$.Amount')::VARCHAR AS INTEGER) END AS amount
  FROM raw
), arrivals AS (
  SELECT logged_at, max(ts) AS max_ts FROM decoded GROUP BY logged_at
), marks AS (
  SELECT logged_at,
         max(max_ts) OVER (ORDER BY logged_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 30 MINUTES AS wm
  FROM arrivals
), kept AS (
  SELECT d.*, time_bucket(INTERVAL 15 MINUTES, d.ts) AS ws
  FROM decoded d JOIN marks m USING (logged_at)
  WHERE d.ts IS NOT NULL
    AND (m.wm IS NULL OR time_bucket(INTERVAL 15 MINUTES, d.ts) + INTERVAL 15 MINUTES > m.wm)
), windows AS (
  SELECT ws AS window_start, ws + INTERVAL 15 MINUTES AS window_end,
         coalesce(sum(CASE WHEN typ = 'BUY' THEN amount END), 0)::BIGINT AS TotalBuy,
         coalesce(sum(CASE WHEN typ = 'SELL' THEN amount END), 0)::BIGINT AS TotalSell
  FROM kept
  GROUP BY ws
)
SELECT date_trunc('hour', window_start) AS hour_start, date_trunc('hour', window_start) + INTERVAL 1 HOUR AS hour_end,
       sum(TotalBuy)::BIGINT AS TotalBuy, sum(TotalSell)::BIGINT AS TotalSell, count(*) AS windows
FROM windows GROUP BY ALL
