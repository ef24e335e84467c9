WITH w AS (
  SELECT line_no, dt,
         max(epoch_us(dt)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 50000 AS wm_after,
         max(epoch_us(dt)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 50000 AS wm_before
  FROM order_stream
)
SELECT line_no, dt, make_timestamp((wm_after)::BIGINT)::TIMESTAMPTZ AS watermark,
       CASE WHEN dt IS NULL OR wm_before IS NULL THEN NULL ELSE epoch_us(dt) <= wm_before END AS behind
FROM w
