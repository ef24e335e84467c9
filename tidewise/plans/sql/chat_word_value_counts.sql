WITH words AS (
  SELECT line_no, ts, unnest(w) AS word, unnest(generate_series(0, len(w) - 1)) AS position
  FROM (SELECT line_no, ts, list_filter(string_split(value, ' '), lambda x: x <> '') AS w FROM chat_lines)
  WHERE len(w) > 0
), x AS (SELECT word, (epoch_us(ts) // 1000000) * 1000000 - k * 1000000 AS ws FROM words, range(0, 3) r(k))
SELECT make_timestamp((ws)::BIGINT)::TIMESTAMPTZ AS window_start, make_timestamp((ws + 3000000)::BIGINT)::TIMESTAMPTZ AS window_end, word, count(*)::BIGINT AS count FROM x GROUP BY ws, word
