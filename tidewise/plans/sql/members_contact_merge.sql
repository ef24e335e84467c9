SELECT user_id, name, age, phone, concat_ws(',', name, age::VARCHAR, phone::VARCHAR) AS value FROM members
