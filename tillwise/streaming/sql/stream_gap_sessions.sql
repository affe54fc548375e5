WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM on_time
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
    count(*) FILTER (event_type = 'page_view') AS page_views
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM marked)
GROUP BY user_id, visit
