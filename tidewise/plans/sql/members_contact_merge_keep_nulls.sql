SELECT user_id, concat_ws(',', coalesce(name, 'null'), coalesce(age::VARCHAR, 'null'), coalesce(phone::VARCHAR, 'null')) AS value FROM members
