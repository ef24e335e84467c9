WITH 
wm AS (
  SELECT line_no, order_id, name, dt,
         make_timestamp((max(epoch_us(dt)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 50000)::BIGINT)::TIMESTAMPTZ AS watermark,
         (epoch_us(dt) // 5000000) * 5000000 AS ws
  FROM order_stream WHERE dt IS NOT NULL
), st AS (
  SELECT *, CASE WHEN watermark IS NULL OR epoch_us(watermark) < ws + 4999000 THEN 'on_time'
                 WHEN epoch_us(watermark) < ws + 4999000 + 2000000 THEN 'late_accepted' ELSE 'too_late' END AS status
  FROM wm
)
SELECT line_no, order_id, name, dt, watermark FROM st WHERE status = 'too_late'
