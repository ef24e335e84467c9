WITH ticks AS (
  SELECT line_no, value, trim(string_split(value, ',')[1]) AS t_text,
         trim(string_split(value, ',')[2]) AS code, trim(string_split(value, ',')[3]) AS price
  FROM trade_lines
), parsed AS (
  SELECT line_no, value, t_text,
         CASE WHEN regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
              THEN (try_strptime(t_text, '%Y-%m-%d %H:%M:%S.%g') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t,
         CASE WHEN code <> '' THEN code END AS code,
         CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(price AS DOUBLE) END AS v
  FROM ticks
), k AS (
  SELECT line_no, t, code, max(t) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rm
  FROM parsed WHERE t IS NOT NULL
)
SELECT line_no, t AS tx_time, code AS tx_code, rm AS running_max, coalesce(t < rm, false) AS out_of_order FROM k
