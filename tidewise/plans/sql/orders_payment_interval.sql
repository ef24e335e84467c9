SELECT o.order_id, o.line_no AS order_line_no, p.line_no AS payment_line_no, o.dt AS order_dt, p.dt AS payment_dt,
       o.name AS product, p.name AS channel
FROM order_stream o JOIN payment_stream p ON o.order_id = p.order_id
 AND epoch_us(p.dt) >= epoch_us(o.dt) - 1000000 AND epoch_us(p.dt) <= epoch_us(o.dt)
