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
)
SELECT kpart, koffset, kts, u AS browse_user, t AS browse_ts, (epoch_us(kts) - epoch_us(t)) / 1e6 AS lag_seconds,
       t < kts - INTERVAL 60 SECOND AS stale FROM rec
