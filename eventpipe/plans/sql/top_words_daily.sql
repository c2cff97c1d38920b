-- The twenty most frequent folded words for each day of arrival.
WITH t AS (
  SELECT line_id, value, timezone('UTC', received_at) AS received_at FROM text_lines
),
w AS (
  SELECT received_at, lower(regexp_replace(tok, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g')) AS word FROM (SELECT received_at, unnest(regexp_split_to_array(value, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS tok FROM t)
),
c AS (
  SELECT received_at::DATE AS day, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, word) AS rank FROM c
)
SELECT day, rank::INTEGER AS rank, word, count FROM r WHERE rank <= 20
