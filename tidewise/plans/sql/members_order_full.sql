SELECT m.user_id AS member_user_id, m.login, m.name AS member_name, o.user_id AS order_user_id, o.line_no, o.order_id, o.name AS product, o.order_num FROM members m FULL JOIN order_stream o ON m.user_id = o.user_id
