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
ck AS (SELECT * FROM cv WHERE u IS NOT NULL AND t IS NOT NULL), e_raw AS (SELECT kpart, koffset, kts, TRY(decode(value)) AS s FROM event_msgs),
e_js AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j
  FROM e_raw
), e_rec AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.eventTime') END AS eventTime,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.eventType') END AS eventType,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.userID') END AS userID
  FROM e_js
),
ev AS (SELECT userID, CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN (try_strptime(eventTime, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t FROM e_rec),
acts AS (
  SELECT m.user_id, bk.t, 1 AS b, 0 AS c, 0 AS e, 0 AS o FROM bk JOIN members m ON bk.u = m.login
  UNION ALL SELECT m.user_id, ck.t, 0, 1, 0, 0 FROM ck JOIN members m ON ck.u = m.login
  UNION ALL SELECT m.user_id, ev.t, 0, 0, 1, 0 FROM ev JOIN members m ON ev.userID = m.user_id::VARCHAR WHERE ev.t IS NOT NULL
  UNION ALL SELECT m.user_id, o.dt, 0, 0, 0, 1 FROM order_stream o JOIN members m ON o.user_id = m.user_id WHERE o.dt IS NOT NULL
), days AS (
  SELECT user_id, CAST(to_timestamp(0) + to_microseconds(((epoch_us(t) + 28800000000) // 86400000000) * 86400000000) AS DATE) AS day,
         b, c, e, o FROM acts
)
SELECT d.user_id, m.login, m.city, d.day, sum(b)::BIGINT AS browses, sum(c)::BIGINT AS clicks,
       sum(e)::BIGINT AS events, sum(o)::BIGINT AS orders
FROM days d JOIN members m ON d.user_id = m.user_id GROUP BY d.user_id, m.login, m.city, d.day
