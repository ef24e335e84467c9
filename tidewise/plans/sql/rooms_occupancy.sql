WITH moves AS (SELECT DISTINCT line_no, room_id, action, coalesce(uv, 0) AS uv, recv_ts FROM room_actions WHERE action IN ('joinroom', 'exitroom')),
w AS (
  SELECT room_id, epoch_us(recv_ts) // 10000000 AS w, coalesce(sum(uv) FILTER (action = 'joinroom'), 0)::BIGINT AS entered,
         coalesce(sum(uv) FILTER (action = 'exitroom'), 0)::BIGINT AS exited
  FROM moves GROUP BY 1, 2
), p AS (SELECT *, (sum(entered - exited) OVER (PARTITION BY room_id ORDER BY w))::BIGINT AS present FROM w)
SELECT room_id, make_timestamp(w * 10000000)::TIMESTAMPTZ AS window_start, entered, exited, present,
       max(present) OVER (PARTITION BY room_id ORDER BY w) AS peak
FROM p
