WITH tt AS (
  SELECT line_no, value, trim(string_split(value, ',')[1]) AS t_text,
         trim(string_split(value, ',')[2]) AS code, trim(string_split(value, ',')[3]) AS price
  FROM trade_lines
), tp AS (
  SELECT line_no, value, t_text,
         CASE WHEN regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
              THEN (try_strptime(t_text, '%Y-%m-%d %H:%M:%S.%g') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t,
         CASE WHEN code <> '' THEN code END AS code,
         CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(price AS DOUBLE) END AS v
  FROM tt
), qt AS (
  SELECT line_no, value, trim(string_split(value, ',')[1]) AS t_text,
         trim(string_split(value, ',')[2]) AS code, trim(string_split(value, ',')[3]) AS price
  FROM quote_lines
), qp AS (
  SELECT line_no, value, t_text,
         CASE WHEN regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
              THEN (try_strptime(t_text, '%Y-%m-%d %H:%M:%S.%g') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t,
         CASE WHEN code <> '' THEN code END AS code,
         CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(price AS DOUBLE) END AS v
  FROM qt
),
tr AS (SELECT *, epoch_us(t) // 3000000 AS w FROM tp WHERE t IS NOT NULL AND code IS NOT NULL AND v IS NOT NULL),
qu AS (SELECT *, epoch_us(t) // 3000000 AS w FROM qp WHERE t IS NOT NULL AND code IS NOT NULL AND v IS NOT NULL)

SELECT coalesce(tr.code, qu.code) AS code, coalesce(tr.t_text, '') AS tx_time, coalesce(qu.t_text, '') AS md_time,
       coalesce(tr.v, 0.0) AS tx_value, coalesce(qu.v, 0.0) AS md_value,
       CASE WHEN tr.code IS NOT NULL AND qu.code IS NOT NULL THEN 'Inner Join Test'
            WHEN tr.code IS NOT NULL THEN 'Left Join Test' ELSE 'Right Join Test' END AS label
FROM tr FULL JOIN qu ON tr.code = qu.code AND tr.w = qu.w
