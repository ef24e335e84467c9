WITH o AS (SELECT order_id, count(*) AS n FROM order_stream GROUP BY order_id),
p AS (SELECT order_id, count(*) AS n, coalesce(sum(pay_cents), 0) AS cents FROM payment_stream GROUP BY order_id)
SELECT coalesce(o.order_id, p.order_id) AS order_id, coalesce(o.n, 0)::BIGINT AS order_rows, coalesce(p.n, 0)::BIGINT AS payments,
       coalesce(p.cents, 0)::BIGINT AS paid_cents,
       CASE WHEN o.n IS NULL THEN 'unknown_order' WHEN p.n IS NULL THEN 'unpaid' ELSE 'paid' END AS status
FROM o FULL JOIN p ON o.order_id = p.order_id
