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
), md_raw AS (
  SELECT line_no, trim(string_split(value, ',')[1]) AS t_text, trim(string_split(value, ',')[2]) AS code,
         trim(string_split(value, ',')[3]) AS price
  FROM quote_lines
), md AS (
  SELECT line_no, code, CAST(price AS DOUBLE) AS v,
         (try_strptime(t_text, '%Y-%m-%d %H:%M:%S.%g') - INTERVAL 8 HOUR)::TIMESTAMPTZ AS t
  FROM md_raw
  WHERE regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
    AND try_strptime(t_text, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL AND code <> ''
    AND regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
ranked AS (
  SELECT tx.line_no, tx.code, tx.t AS tx_time, tx.v AS tx_value, md.line_no AS quote_line_no, md.t AS md_time, md.v AS md_value,
         row_number() OVER (PARTITION BY tx.line_no ORDER BY md.t DESC NULLS LAST, md.line_no DESC) AS r
  FROM tx LEFT JOIN md ON md.code = tx.code AND md.t <= tx.t
)
SELECT line_no, code, tx_time, tx_value, quote_line_no, md_time, md_value FROM ranked WHERE r = 1
