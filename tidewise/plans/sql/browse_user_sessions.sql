WITH raw AS (SELECT kpart, koffset, kts, TRY(decode(value)) AS s FROM browse_msgs),
js AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j
  FROM raw
), dec AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.browse_user') END AS u,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.browse_time') END AS t_text
  FROM js
), rec AS (
  SELECT kpart, koffset, kts, u,
         CASE WHEN regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN (try_strptime(t_text, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t
  FROM dec
), p AS (SELECT u, epoch_us(t) AS tu, count(*) AS n FROM rec WHERE u IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2),
g AS (SELECT u, tu, n, CASE WHEN tu - lag(tu) OVER (PARTITION BY u ORDER BY tu) <= 600000000 THEN 0 ELSE 1 END AS brk FROM p),
s AS (SELECT u, tu, n, sum(brk) OVER (PARTITION BY u ORDER BY tu ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT u AS browse_user, make_timestamp((min(tu))::BIGINT)::TIMESTAMPTZ AS session_start, make_timestamp((max(tu) + 600000000)::BIGINT)::TIMESTAMPTZ AS session_end, sum(n)::BIGINT AS browses
FROM s GROUP BY u, sid
