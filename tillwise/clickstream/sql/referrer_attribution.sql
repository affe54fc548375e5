WITH touches AS (
    SELECT origin, amount, count(*) OVER (PARTITION BY transaction_id) AS touch_count,
        row_number() OVER (PARTITION BY transaction_id ORDER BY started, s.session_id) AS place
    FROM completed o LEFT JOIN sessions s
        ON s.user_id = o.user_id AND started BETWEEN order_time - INTERVAL 168 HOUR AND order_time
)
SELECT origin AS referrer,
    CAST(coalesce(sum(amount) FILTER (place = 1), 0) AS DOUBLE) AS first_touch_revenue,
    CAST(coalesce(sum(amount) FILTER (place = touch_count), 0) AS DOUBLE) AS last_touch_revenue,
    sum(amount / touch_count) AS linear_revenue
FROM touches
GROUP BY origin
