WITH b_raw AS (SELECT kpart, koffset, kts, TRY(decode(value)) AS s FROM browse_msgs),
b_js AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j
  FROM b_raw
), b_rec AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.browse_time') END AS browse_time,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.browse_user') END AS browse_user
  FROM b_js
), bv AS (SELECT kpart, koffset, kts, browse_user AS u, CASE WHEN regexp_full_match(browse_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN (try_strptime(browse_time, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t FROM b_rec),
bk AS (SELECT * FROM bv WHERE u IS NOT NULL AND t IS NOT NULL), c_raw AS (SELECT kpart, koffset, kts, TRY(decode(value)) AS s FROM click_msgs),
c_js AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j
  FROM c_raw
), c_rec AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.click_time') END AS click_time,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.click_user') END AS click_user
  FROM c_js
), cv AS (SELECT kpart, koffset, kts, click_user AS u, CASE WHEN regexp_full_match(click_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN (try_strptime(click_time, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t FROM c_rec),
ck AS (SELECT * FROM cv WHERE u IS NOT NULL AND t IS NOT NULL)
SELECT coalesce(b.u, c.u) AS user, b.t AS browse_ts, c.t AS click_ts, b.kpart AS browse_kpart, b.koffset AS browse_koffset, c.kpart AS click_kpart, c.koffset AS click_koffset FROM bk b FULL JOIN ck c ON b.u = c.u AND c.t >= b.t AND c.t <= b.t + INTERVAL 20 SECOND
