SELECT coalesce(m.user_id, o.user_id) AS user_id, CASE WHEN m.user_id IS NULL THEN '-' ELSE m.login END AS login, CASE WHEN o.user_id IS NULL THEN '-' ELSE o.order_id END AS order_id FROM members m FULL JOIN order_stream o ON m.user_id = o.user_id
