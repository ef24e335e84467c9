WITH words AS (
  SELECT line_no, ts, unnest(w) AS word, unnest(generate_series(0, len(w) - 1)) AS position
  FROM (SELECT line_no, ts, list_filter(regexp_split_to_array(value, '[ \t\n\r\f\v]+'), lambda x: x <> '') AS w FROM chat_lines)
  WHERE len(w) > 0
)
SELECT line_no, ts, position::INTEGER AS position, word FROM words
