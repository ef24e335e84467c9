SELECT m.user_id AS user_id, m.login, m.name AS member_name, o.line_no, o.order_id, o.name AS product, o.order_num FROM members m INNER JOIN order_stream o ON m.user_id = o.user_id
