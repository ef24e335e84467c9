WITH posts AS (
  SELECT seq_no, enqueued_time, string_split(TRY(decode(body)), ';')[1] AS name,
         string_split(TRY(decode(body)), ';')[2] AS t_text
  FROM post_msgs
), kept AS (
  SELECT seq_no, name,
         CASE WHEN regexp_full_match(t_text, '\d{8} \d{2}:\d{2}:\d{2}')
              THEN (try_strptime(t_text, '%Y%m%d %H:%M:%S') - INTERVAL 8 HOUR)::TIMESTAMPTZ END AS post_time
  FROM posts
), w AS (
  SELECT seq_no, name, post_time, (epoch_us(post_time) // 300000000) * 300000000 AS ws,
         max(epoch_us(post_time)) OVER (ORDER BY seq_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 900000000 AS wm
  FROM kept WHERE name IS NOT NULL AND post_time IS NOT NULL
)

SELECT seq_no, name, post_time, make_timestamp((ws + 300000000)::BIGINT)::TIMESTAMPTZ AS window_end, make_timestamp((wm)::BIGINT)::TIMESTAMPTZ AS watermark
FROM w WHERE ws + 300000000 <= wm
