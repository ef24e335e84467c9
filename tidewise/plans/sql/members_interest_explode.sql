SELECT user_id, unnest(interests) AS interest FROM members
