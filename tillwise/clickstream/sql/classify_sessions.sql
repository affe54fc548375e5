SELECT session_id, user_id, count(product_id) > 0 AS has_cart, has_cart AND saw_checkout AS reached_checkout,
    CASE WHEN reached_checkout AND rate IS NOT NULL THEN 'converted' WHEN has_cart THEN 'abandoned' ELSE 'browsed' END
        AS conversion_status
FROM tracked_sessions LEFT JOIN tracked_lines USING (session_id, user_id)
GROUP BY session_id, user_id, saw_checkout, rate
