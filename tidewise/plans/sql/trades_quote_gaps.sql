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
qu AS (SELECT *, epoch_us(t) // 3000000 AS w FROM qp WHERE t IS NOT NULL AND code IS NOT NULL AND v IS NOT NULL),
sides AS (
  SELECT code, w, count(*) FILTER (feed = 'trade') AS trades, count(*) FILTER (feed = 'quote') AS quotes
  FROM (SELECT code, w, 'trade' AS feed FROM tr UNION ALL SELECT code, w, 'quote' FROM qu) GROUP BY code, w
)
SELECT code, make_timestamp(w * 3000000)::TIMESTAMPTZ AS window_start,
       CASE WHEN trades = 0 THEN 'trade' ELSE 'quote' END AS missing, trades + quotes AS lines
FROM sides WHERE trades = 0 OR quotes = 0
