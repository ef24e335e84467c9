WITH words AS (
  SELECT line_no, ts, unnest(w) AS word, unnest(generate_series(0, len(w) - 1)) AS position
  FROM (SELECT line_no, ts, list_filter(regexp_split_to_array(value, '[ \t\n\r\f\v]+'), lambda x: x <> '') AS w FROM chat_lines)
  WHERE len(w) > 0
)
SELECT word, make_timestamp(((epoch_us(ts) // 15000000) * 15000000)::BIGINT)::TIMESTAMPTZ AS window_start, make_timestamp(((epoch_us(ts) // 15000000) * 15000000 + 15000000)::BIGINT)::TIMESTAMPTZ AS window_end, count(*)::BIGINT AS count FROM words GROUP BY word, epoch_us(ts) // 15000000
