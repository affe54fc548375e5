SELECT product_id, CAST(sum(cart) AS BIGINT) AS cart_units, CAST(sum(ordered) AS BIGINT) AS order_units,
    CAST(sum(if(is_matched, 0, cart)) AS BIGINT) AS units_without_order,
    CAST(sum(if(is_matched, 0, ordered)) AS BIGINT) AS units_without_session,
    CAST(sum(if(is_matched, ordered - cart, 0)) AS BIGINT) AS quantity_gap,
    count(*) FILTER (is_matched AND ordered <> cart) AS differing_sessions
FROM (
    SELECT product_id, sum(cart) AS cart, sum(ordered) AS ordered, EXISTS (
        SELECT 1 FROM sessions s JOIN completed USING (session_id, user_id)
        WHERE conversion_status = 'converted' AND s.session_id = u.session_id AND s.user_id = u.user_id
    ) AS is_matched
    FROM (
        SELECT session_id, user_id, product_id, coalesce(quantity, 1) AS cart, 0 AS ordered
        FROM cart_lines WHERE conversion_status = 'converted'
        UNION ALL
        SELECT session_id, o.user_id, product_id, 0, coalesce(quantity, 0)
        FROM lines JOIN completed o USING (transaction_id)
    ) u
    GROUP BY session_id, user_id, product_id
)
GROUP BY product_id
