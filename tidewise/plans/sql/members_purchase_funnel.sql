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
ck AS (SELECT * FROM cv WHERE u IS NOT NULL AND t IS NOT NULL),
logins AS (SELECT login, min(user_id) AS user_id FROM members GROUP BY login),
b AS (SELECT user_id, CAST(timezone('UTC', t + INTERVAL 8 HOUR) AS DATE) AS day, min(t) AS t FROM bk JOIN logins ON login = u GROUP BY 1, 2),
c AS (
  SELECT b.user_id, b.day, min(ck.t) AS t FROM ck JOIN logins ON login = u JOIN b ON b.user_id = logins.user_id
  WHERE CAST(timezone('UTC', ck.t + INTERVAL 8 HOUR) AS DATE) = b.day AND ck.t >= b.t GROUP BY 1, 2
), o AS (
  SELECT c.user_id, c.day, bool_or(order_id IN (SELECT order_id FROM payment_stream)) AS paid
  FROM order_stream JOIN c USING (user_id) WHERE CAST(timezone('UTC', dt + INTERVAL 8 HOUR) AS DATE) = c.day AND dt >= c.t GROUP BY 1, 2
)
SELECT b.day, city, count(*) AS browsed, count(c.t) AS clicked, count(o.paid) AS ordered, count(*) FILTER (o.paid) AS paid
FROM b JOIN members m ON m.user_id = b.user_id LEFT JOIN c ON c.user_id = b.user_id AND c.day = b.day
LEFT JOIN o ON o.user_id = b.user_id AND o.day = b.day
GROUP BY b.day, city
