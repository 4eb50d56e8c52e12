WITH rests AS (
    SELECT day,
        actions[list_position(actions, 'view_product') + 1:] AS viewed,
        viewed[list_position(viewed, 'add_to_cart') + 1:] AS carted,
        carted[list_position(carted, 'checkout_start') + 1:] AS checkout,
        checkout[list_position(checkout, 'purchase') + 1:] AS purchased
    FROM loaded_sessions
)
SELECT day AS activity_date, count(*) AS sessions_cnt, count(viewed) AS viewed_cnt,
    count(carted) AS carted_cnt, count(checkout) AS checkout_cnt, count(purchased) AS purchased_cnt
FROM rests
GROUP BY day
