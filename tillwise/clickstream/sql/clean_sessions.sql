SELECT session_id, user_id, started AS start_time, ended AS end_time, duration_seconds, viewed_products,
    conversion_status, origin AS referrer
FROM sessions
