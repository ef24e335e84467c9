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
)
SELECT kpart, koffset, kts, eventTime, eventType, userID FROM e_rec
