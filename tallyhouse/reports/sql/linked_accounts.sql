WITH RECURSIVE held AS (
    SELECT DISTINCT user_id,
        nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM users WHERE user_id IS NOT NULL
),
spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY address) AS hub FROM held WHERE address NOTNULL
),
links(user_id, other) AS (
    SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes
),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM held
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
