WITH raw AS (SELECT kpart, koffset, kts, TRY(decode(value)) AS s FROM event_msgs),
js AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_valid(s) THEN s WHEN json_valid(replace(s, '''', '"')) THEN replace(s, '''', '"') END AS j
  FROM raw
), dec AS (
  SELECT kpart, koffset, kts,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.userID') END AS u,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.eventTime') END AS t_text, CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.eventType') END AS et
  FROM js
), rec AS (
  SELECT kpart, koffset, kts, u, et, t_text,
         CASE WHEN regexp_full_match(t_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN (try_strptime(t_text, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS t
  FROM dec
)
SELECT r.t_text AS eventTime, r.et AS eventType, r.u AS userID, m.user_id, m.login, m.name, m.age, m.phone, m.city
FROM rec r JOIN members m ON r.u = m.user_id::VARCHAR
