SELECT from_page, to_page, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT unnest(pages_visited) AS from_page, unnest(pages_visited[2:]) AS to_page
    FROM loaded_sessions
)
WHERE from_page IS NOT NULL AND to_page IS NOT NULL
GROUP BY from_page, to_page
