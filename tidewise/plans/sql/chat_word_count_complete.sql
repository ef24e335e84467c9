WITH words AS (
  SELECT line_no, ts, unnest(w) AS word, unnest(generate_series(0, len(w) - 1)) AS position
  FROM (SELECT line_no, ts, list_filter(string_split(value, ' '), lambda x: x <> '') AS w FROM chat_lines)
  WHERE len(w) > 0
)
SELECT make_timestamp(((epoch_us(ts) // 240000000) * 240000000)::BIGINT)::TIMESTAMPTZ AS window_start, make_timestamp(((epoch_us(ts) // 240000000) * 240000000 + 240000000)::BIGINT)::TIMESTAMPTZ AS window_end,
       word, count(*)::BIGINT AS count FROM words GROUP BY epoch_us(ts) // 240000000, word
