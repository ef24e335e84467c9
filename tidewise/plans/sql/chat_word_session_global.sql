WITH words AS (
  SELECT line_no, ts, unnest(w) AS word, unnest(generate_series(0, len(w) - 1)) AS position
  FROM (SELECT line_no, ts, list_filter(regexp_split_to_array(value, '[ \t\n\r\f\v]+'), lambda x: x <> '') AS w FROM chat_lines)
  WHERE len(w) > 0
), p AS (SELECT epoch_us(ts) AS t, count(*) AS n FROM words GROUP BY 1),
g AS (SELECT t, n, CASE WHEN t - lag(t) OVER (ORDER BY t) <= 600000000 THEN 0 ELSE 1 END AS brk FROM p),
s AS (SELECT t, n, sum(brk) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT make_timestamp((min(t))::BIGINT)::TIMESTAMPTZ AS session_start, make_timestamp((max(t) + 600000000)::BIGINT)::TIMESTAMPTZ AS session_end, sum(n)::BIGINT AS count FROM s GROUP BY sid
