SELECT user_id, name, email, created_at FROM loaded_users
