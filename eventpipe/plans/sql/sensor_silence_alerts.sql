-- Silences of more than 30 minutes in the arrivals of each sensor, including those that last to the end of the feed.
WITH heard AS (
  SELECT DISTINCT msg_key AS sensor, timezone('UTC', logged_at) AS heard_at FROM sensor_feed WHERE msg_key IS NOT NULL
),
followed AS (
  SELECT sensor, heard_at AS last_seen, lead(heard_at) OVER (PARTITION BY sensor ORDER BY heard_at) AS back FROM heard
)
SELECT sensor, last_seen, last_seen + INTERVAL 30 MINUTES AS alert_at FROM followed
WHERE coalesce(back, (SELECT timezone('UTC', max(logged_at)) FROM sensor_feed)) > last_seen + INTERVAL 30 MINUTES
