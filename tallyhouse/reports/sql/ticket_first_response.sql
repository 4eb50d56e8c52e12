SELECT ticket_id, created_at, issue_type, coalesce(len(answers), 0)::INTEGER AS answers_cnt,
    list_min(answers) AS first_response_at,
    (epoch_us(first_response_at) - epoch_us(created_at)) // 1000000 AS wait_sec
FROM (
    SELECT *,
        [m."timestamp" FOR m IN messages IF m.sender = 'support' AND m."timestamp" >= created_at]
            AS answers
    FROM loaded_tickets
)
