WITH posts AS (
  SELECT seq_no, enqueued_time, string_split(TRY(decode(body)), ';')[1] AS name,
         string_split(TRY(decode(body)), ';')[2] AS t_text
  FROM post_msgs
), kept AS (
  SELECT seq_no, name,
         CASE WHEN regexp_full_match(t_text, '\d{8} \d{2}:\d{2}:\d{2}')
              THEN (try_strptime(t_text, '%Y%m%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS post_time
  FROM posts
)
SELECT p.seq_no, p.enqueued_time, p.name, k.post_time FROM posts p JOIN kept k USING (seq_no)
