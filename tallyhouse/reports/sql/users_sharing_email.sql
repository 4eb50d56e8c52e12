SELECT
    translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS address,
    count(*) AS users_cnt, first(user_id ORDER BY created_at, user_id) AS first_user_id,
    min(created_at) AS first_created_at
FROM loaded_users
GROUP BY address
HAVING address <> '' AND count(*) > 1
