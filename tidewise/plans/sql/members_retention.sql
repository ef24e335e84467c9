WITH b_raw AS (SELECT topic, kpart, koffset, TRY(decode(value)) AS s FROM browse_msgs),
b_js AS (
  SELECT topic, kpart, koffset,
         CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j
  FROM b_raw
), b_rec AS (
  SELECT topic, kpart, koffset,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.browse_time') END AS browse_time,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.browse_user') END AS browse_user
  FROM b_js
), bv AS (SELECT topic, kpart, koffset, browse_user AS u, CASE WHEN regexp_full_match(browse_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN (try_strptime(browse_time, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t FROM b_rec),
bk AS (SELECT * FROM bv WHERE u IS NOT NULL AND t IS NOT NULL), c_raw AS (SELECT topic, kpart, koffset, TRY(decode(value)) AS s FROM click_msgs),
c_js AS (
  SELECT topic, kpart, koffset,
         CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j
  FROM c_raw
), c_rec AS (
  SELECT topic, kpart, koffset,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.click_time') END AS click_time,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.click_user') END AS click_user
  FROM c_js
), cv AS (SELECT topic, kpart, koffset, click_user AS u, CASE WHEN regexp_full_match(click_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN (try_strptime(click_time, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t FROM c_rec),
ck AS (SELECT * FROM cv WHERE u IS NOT NULL AND t IS NOT NULL), e_raw AS (SELECT topic, kpart, koffset, TRY(decode(value)) AS s FROM event_msgs),
e_js AS (
  SELECT topic, kpart, koffset,
         CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j
  FROM e_raw
), e_rec AS (
  SELECT topic, kpart, koffset,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.eventTime') END AS eventTime,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.eventType') END AS eventType,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.userID') END AS userID
  FROM e_js
),
ev AS (SELECT topic, kpart, koffset, userID, CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN (try_strptime(eventTime, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t FROM e_rec),
a AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', t + INTERVAL 8 HOUR) AS DATE) AS day FROM (
    SELECT (SELECT min(user_id) FROM members m WHERE m.login = u) AS user_id, t FROM (SELECT u, t FROM bk UNION ALL SELECT u, t FROM ck)
    UNION ALL SELECT (SELECT min(user_id) FROM members m WHERE m.user_id::VARCHAR = ev.userID), t FROM ev
    UNION ALL SELECT user_id, dt FROM order_stream WHERE user_id IN (SELECT user_id FROM members)
  ) WHERE user_id IS NOT NULL AND t IS NOT NULL
), f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM a)
SELECT first_day, (day - first_day)::INT AS days_later,
       (SELECT count(DISTINCT user_id) FROM f g WHERE g.first_day = f.first_day) AS cohort, count(*) AS active
FROM f GROUP BY first_day, day
