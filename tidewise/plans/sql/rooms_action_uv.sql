SELECT room_id, coalesce(sum(uv) FILTER (WHERE action = 'joinroom'), 0)::BIGINT AS joinroom_uv, coalesce(sum(uv) FILTER (WHERE action = 'waitformic'), 0)::BIGINT AS waitformic_uv, coalesce(sum(uv) FILTER (WHERE action = 'controlmic'), 0)::BIGINT AS controlmic_uv, coalesce(sum(uv) FILTER (WHERE action = 'exitroom'), 0)::BIGINT AS exitroom_uv FROM room_actions GROUP BY room_id
