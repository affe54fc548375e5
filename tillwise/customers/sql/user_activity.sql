SELECT user_id, count(session_id) AS total_sessions, max(started) AS last_session_start,
    coalesce(list(session_id ORDER BY started DESC, session_id) FILTER (started IS NOT NULL), [])[:5] AS recent_sessions
FROM shop_users LEFT JOIN sessions USING (user_id)
GROUP BY user_id
