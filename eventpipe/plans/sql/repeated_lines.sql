-- Line texts received more than once.
WITH t AS (
  SELECT line_id, value, timezone('UTC', received_at) AS received_at FROM text_lines
)
SELECT value, count(*) AS copies, min(line_id) AS first_line_id FROM t GROUP BY value HAVING count(*) >= 2
