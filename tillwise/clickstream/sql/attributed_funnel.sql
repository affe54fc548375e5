WITH visits AS (
    SELECT origin AS referrer, coalesce(device_profile.type, 'unknown') AS device_type,
        cardinality(cart_contents) > 0 AS has_cart,
        EXISTS (FROM completed o WHERE o.session_id = s.session_id AND o.user_id = s.user_id) AS has_order
    FROM sessions s
)
SELECT ['referrer_device', 'referrer', 'device', 'total'][grouping(referrer, device_type) + 1] AS level,
    referrer, device_type, count(*) AS sessions, count(*) FILTER (has_cart) AS sessions_with_cart,
    count(*) FILTER (has_cart AND has_order) AS sessions_with_purchase,
    100 * sessions_with_cart / sessions AS view_to_cart_rate,
    coalesce(100 * sessions_with_purchase / nullif(sessions_with_cart, 0), 0) AS cart_to_purchase_rate,
    100 * sessions_with_purchase / sessions AS overall_conversion
FROM visits
GROUP BY CUBE (referrer, device_type)
HAVING count(*) > 0
