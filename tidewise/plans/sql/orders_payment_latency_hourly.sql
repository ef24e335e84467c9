WITH o AS (SELECT line_no, order_id, dt FROM order_stream WHERE dt IS NOT NULL),
pr AS (
  SELECT o.line_no, o.dt, p.line_no AS pl, (epoch_us(o.dt) - epoch_us(p.dt)) / 1000.0 AS lead
  FROM o LEFT JOIN payment_stream p ON o.order_id = p.order_id
   AND epoch_us(p.dt) >= epoch_us(o.dt) - 1000000 AND epoch_us(p.dt) <= epoch_us(o.dt)
), per AS (SELECT line_no, dt, count(pl) AS n, sum(lead) AS s FROM pr GROUP BY line_no, dt)
SELECT make_timestamp(((epoch_us(dt) // 3600000000) * 3600000000)::BIGINT)::TIMESTAMPTZ AS hour_start, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE n > 0)::BIGINT AS paid, sum(n)::BIGINT AS pairs, sum(s) / nullif(sum(n), 0) AS mean_lead_ms
FROM per GROUP BY 1
