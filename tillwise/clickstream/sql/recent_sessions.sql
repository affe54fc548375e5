SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY started DESC, session_id) AS INT) AS recency_rank,
    session_id, started AS start_time, duration_seconds, conversion_status
FROM sessions
WHERE started IS NOT NULL
QUALIFY recency_rank <= 5
