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
), craw AS (SELECT kpart, koffset, kts, TRY(decode(value)) AS s FROM click_msgs),
cjs AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j
  FROM craw
), cdec AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.click_user') END AS u,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.click_time') END AS t_text
  FROM cjs
), crec AS (
  SELECT kpart, koffset, kts, u,
         CASE WHEN regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN (try_strptime(t_text, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t
  FROM cdec
)
SELECT b.u AS user, b.t AS browse_ts, c.t AS click_ts, b.kpart AS browse_kpart, b.koffset AS browse_koffset,
       c.kpart AS click_kpart, c.koffset AS click_koffset
FROM rec b JOIN crec c ON b.u = c.u AND c.t >= b.t AND c.t <= b.t + INTERVAL 20 SECOND
WHERE b.u IS NOT NULL AND b.t IS NOT NULL AND c.u IS NOT NULL AND c.t IS NOT NULL
