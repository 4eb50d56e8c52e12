SELECT day AS activity_date,
    (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, page))::INTEGER AS page_rank,
    page, count(*) AS visits, count(DISTINCT ingest_seq) AS sessions_cnt
FROM (SELECT day, ingest_seq, unnest(pages_visited) AS page FROM loaded_sessions)
WHERE page IS NOT NULL
GROUP BY day, page
QUALIFY page_rank <= 10
