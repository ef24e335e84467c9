SELECT o.order_id, o.line_no AS order_line_no, p.line_no AS payment_line_no, o.dt AS order_dt, p.dt AS payment_dt, p.pay_cents
FROM order_stream o JOIN payment_stream p ON o.order_id = p.order_id
