WITH moves AS (
    SELECT coalesce(page_type, 'unknown') AS to_page,
        lag(to_page) OVER (PARTITION BY session_id, user_id ORDER BY view_time, sequence) AS from_page
    FROM views WHERE view_time IS NOT NULL
)
SELECT from_page, to_page, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM moves
GROUP BY from_page, to_page
