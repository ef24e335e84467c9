WITH e_raw AS (SELECT kpart, koffset, kts, TRY(decode(value)) AS s FROM event_msgs),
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
ev AS (SELECT eventType, userID, CASE WHEN regexp_full_match(eventTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN (try_strptime(eventTime, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t FROM e_rec)
SELECT make_timestamp(((epoch_us(t) // 3600000000) * 3600000000)::BIGINT)::TIMESTAMPTZ AS window_start,
       make_timestamp(((epoch_us(t) // 3600000000) * 3600000000 + 3600000000)::BIGINT)::TIMESTAMPTZ AS window_end,
       m.city, ev.eventType AS event_type, count(*)::BIGINT AS events, count(DISTINCT m.user_id)::BIGINT AS users
FROM ev JOIN members m ON ev.userID = m.user_id::VARCHAR
WHERE ev.t IS NOT NULL
GROUP BY 1, 2, m.city, ev.eventType
