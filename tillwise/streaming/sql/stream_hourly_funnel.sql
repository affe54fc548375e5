SELECT date_trunc('hour', event_time) AS window_start,
    count(DISTINCT (session_id, user_id)) AS active_sessions,
    count(DISTINCT (session_id, user_id)) FILTER (event_type = 'cart_update' AND quantity > 0) AS cart_sessions,
    count(DISTINCT (session_id, user_id))
        FILTER (event_type = 'page_view' AND page_type IN ('checkout', 'confirmation')) AS checkout_sessions,
    count(DISTINCT (session_id, user_id)) FILTER (event_type = 'payment') AS paying_sessions
FROM on_time
GROUP BY window_start
