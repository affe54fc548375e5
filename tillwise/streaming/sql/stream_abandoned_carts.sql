WITH placed AS (
    SELECT *, lead(event_time) OVER visit AS next_time, count(*) FILTER (event_type = 'payment') OVER visit AS payments
    FROM on_time WHERE event_type IN ('cart_update', 'payment')
    WINDOW visit AS (PARTITION BY session_id, user_id ORDER BY event_time, event_id)
)
SELECT event_id, session_id, user_id,
    CAST(sum(quantity) OVER (PARTITION BY session_id, user_id, payments ORDER BY event_time, event_id) AS BIGINT)
        AS cart_units,
    event_time + INTERVAL 30 MINUTE AS alert_time
FROM placed
WHERE event_type = 'cart_update'
QUALIFY cart_units > 0 AND coalesce(next_time > alert_time, true)
