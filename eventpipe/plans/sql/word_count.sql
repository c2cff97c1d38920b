-- Count of every single-space token of the text feed.
WITH t AS (
  SELECT line_id, value, timezone('UTC', received_at) AS received_at FROM text_lines
)
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM t) GROUP BY word
