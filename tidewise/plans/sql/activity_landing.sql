WITH records AS (
  SELECT DISTINCT 'browse' AS source, topic, kpart, koffset, TRY(decode(value)) AS s FROM browse_msgs
  UNION ALL SELECT DISTINCT 'click' AS source, topic, kpart, koffset, TRY(decode(value)) AS s FROM click_msgs
  UNION ALL SELECT DISTINCT 'event' AS source, topic, kpart, koffset, TRY(decode(value)) AS s FROM event_msgs
), js AS (
  SELECT *, CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j FROM records
), fields AS (
  SELECT source, topic, kpart, koffset,
         json_extract_string(j, CASE source WHEN 'browse' THEN '$.browse_time' WHEN 'click' THEN '$.click_time' ELSE '$.eventTime' END) AS t,
         json_extract_string(j, CASE source WHEN 'browse' THEN '$.browse_user' WHEN 'click' THEN '$.click_user' ELSE '$.userID' END) AS u,
         CASE WHEN source = 'event' THEN json_extract_string(j, '$.eventType') END AS event_type
  FROM js WHERE json_type(j) = 'OBJECT'
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN (try_strptime(t, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS ts FROM fields
)
SELECT source, topic, kpart, koffset, ts, CAST(timezone('UTC', ts + INTERVAL 8 HOUR) AS DATE) AS day, u AS user_text,
       (SELECT min(user_id) FROM members m WHERE u = CASE WHEN source = 'event' THEN m.user_id::VARCHAR ELSE m.login END) AS user_id,
       event_type
FROM timed WHERE ts IS NOT NULL AND u IS NOT NULL
