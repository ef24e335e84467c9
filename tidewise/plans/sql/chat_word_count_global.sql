WITH words AS (
  SELECT line_no, ts, unnest(w) AS word, unnest(generate_series(0, len(w) - 1)) AS position
  FROM (SELECT line_no, ts, list_filter(regexp_split_to_array(value, '[ \t\n\r\f\v]+'), lambda x: x <> '') AS w FROM chat_lines)
  WHERE len(w) > 0
), n AS (
  SELECT line_no, (row_number() OVER (ORDER BY line_no, position) - 1) // 5 AS g FROM words
)
SELECT g::BIGINT AS group_index, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*)::BIGINT AS count
FROM n GROUP BY g HAVING count(*) = 5
