SELECT day AS event_date, coalesce(p.category, 'unknown') AS category, count(*) AS purchases_cnt,
    count(DISTINCT details.user_id) AS buyers_cnt,
    coalesce(sum(money), 0)::DECIMAL(22, 2) AS list_value
FROM loaded_events LEFT JOIN loaded_products p ON details.product_id = p.product_id
WHERE event_type = 'purchase'
GROUP BY ALL
