SELECT day AS event_date, known_type AS event_type, count(*) AS events_cnt,
    count(DISTINCT details.page) AS pages_cnt, count(*) - count(details.page) AS without_page_cnt
FROM loaded_events
GROUP BY day, known_type
