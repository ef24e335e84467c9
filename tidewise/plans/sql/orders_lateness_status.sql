WITH w AS (
  SELECT line_no, order_id, dt,
         max(epoch_us(dt)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 50000 AS wm,
         (epoch_us(dt) // 5000000) * 5000000 AS ws
  FROM order_stream
)
SELECT line_no, order_id, dt, make_timestamp((ws)::BIGINT)::TIMESTAMPTZ AS window_start, make_timestamp((wm)::BIGINT)::TIMESTAMPTZ AS watermark,
       CASE WHEN dt IS NULL THEN NULL
            WHEN wm IS NULL OR wm < ws + 4999000 THEN 'on_time'
            WHEN wm < ws + 4999000 + 2000000 THEN 'late_accepted' ELSE 'too_late' END AS status
FROM w
