WITH c_raw AS (SELECT kpart, koffset, kts, TRY(decode(value)) AS s FROM click_msgs),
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
SELECT kpart, koffset, kts, u AS click_user, t AS click_ts FROM ck
