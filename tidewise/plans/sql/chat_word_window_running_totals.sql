WITH words AS (
  SELECT line_no, ts, unnest(w) AS word, unnest(generate_series(0, len(w) - 1)) AS position
  FROM (SELECT line_no, ts, list_filter(regexp_split_to_array(value, '[ \t\n\r\f\v]+'), lambda x: x <> '') AS w FROM chat_lines)
  WHERE len(w) > 0
), x AS (SELECT word, (epoch_us(ts) // 5000000) * 5000000 - k * 5000000 AS ws FROM words, range(0, 3) r(k)),
c AS (SELECT word, ws, count(*)::BIGINT AS n FROM x GROUP BY word, ws)
SELECT word, make_timestamp((ws)::BIGINT)::TIMESTAMPTZ AS window_start, make_timestamp((ws + 15000000)::BIGINT)::TIMESTAMPTZ AS window_end, n AS window_count,
       sum(n) OVER (PARTITION BY word ORDER BY ws ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total FROM c
