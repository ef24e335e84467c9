WITH tx_raw AS (
  SELECT line_no, trim(string_split(value, ',')[1]) AS t_text, trim(string_split(value, ',')[2]) AS code,
         trim(string_split(value, ',')[3]) AS price
  FROM trade_lines
), tx AS (
  SELECT line_no, code, CAST(price AS DOUBLE) AS v,
         (try_strptime(t_text, '%Y-%m-%d %H:%M:%S.%g') - INTERVAL 8 HOUR)::TIMESTAMPTZ AS t
  FROM tx_raw
  WHERE regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
    AND try_strptime(t_text, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL AND code <> ''
    AND regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)
SELECT code, CAST(timezone('UTC', t + INTERVAL 8 HOUR) AS DATE) AS day,
       first(v ORDER BY t, line_no) AS open, max(v) AS high, min(v) AS low, last(v ORDER BY t, line_no) AS close,
       sum(v) / count(*) AS mean_price, count(*)::BIGINT AS trades
FROM tx GROUP BY ALL
