-- Windows with late trades: totals as published without them, and with all trades.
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
), placed AS (
  SELECT d.*, time_bucket(INTERVAL 15 MINUTES, d.ts) AS ws,
         coalesce(time_bucket(INTERVAL 15 MINUTES, d.ts) + INTERVAL 15 MINUTES <= m.wm, false) AS late
  FROM decoded d JOIN marks m USING (logged_at) WHERE d.ts IS NOT NULL
)
SELECT ws AS window_start, ws + INTERVAL 15 MINUTES AS window_end, count(*) FILTER (WHERE late) AS late_trades,
       coalesce(sum(amount) FILTER (WHERE typ = 'BUY' AND NOT late), 0)::BIGINT AS published_buy,
       coalesce(sum(amount) FILTER (WHERE typ = 'SELL' AND NOT late), 0)::BIGINT AS published_sell,
       coalesce(sum(amount) FILTER (WHERE typ = 'BUY'), 0)::BIGINT AS TotalBuy,
       coalesce(sum(amount) FILTER (WHERE typ = 'SELL'), 0)::BIGINT AS TotalSell
FROM placed GROUP BY ws HAVING count(*) FILTER (WHERE late) > 0
