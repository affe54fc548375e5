SELECT event_id, session_id, user_id, CAST(row_number() OVER visit - 1 AS INT) AS sequence, page_type,
    epoch_us(coalesce(lead(event_time) OVER visit, end_time) - event_time) / 1000000 AS dwell_seconds
FROM tracked JOIN tracked_sessions USING (session_id, user_id)
WHERE event_type = 'page_view'
WINDOW visit AS (PARTITION BY session_id, user_id ORDER BY event_time, event_id)
