WITH changes AS (
    SELECT session_id, user_id, coalesce(page_type, 'unknown') AS page, row_number() OVER visit AS step
    FROM views WHERE view_time IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id, user_id ORDER BY date_trunc('millisecond', view_time), sequence)
    QUALIFY page IS DISTINCT FROM lag(page) OVER visit
),
paths AS (SELECT session_id, user_id, string_agg(page, '>' ORDER BY step) AS path FROM changes GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INT) AS path_rank, path, count(*) AS orders,
    CAST(sum(amount) AS DOUBLE) AS revenue
FROM completed JOIN paths USING (session_id, user_id)
GROUP BY path
QUALIFY path_rank <= 20
