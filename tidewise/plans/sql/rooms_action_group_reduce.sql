SELECT room_id, action, sum(uv)::BIGINT AS uv, sum(m2)::BIGINT AS m2, sum(m3)::BIGINT AS m3, sum(m4)::BIGINT AS m4 FROM room_actions GROUP BY room_id, action
