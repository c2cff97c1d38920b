-- Token counts per hour of arrival.
WITH t AS (
  SELECT line_id, value, timezone('UTC', received_at) AS received_at FROM text_lines
)
SELECT hour, word, count(*) AS count FROM (SELECT date_trunc('hour', received_at) AS hour, unnest(string_split(value, ' ')) AS word FROM t) GROUP BY ALL
