WITH counts AS (
    SELECT count(*) AS total_sessions, count(*) FILTER (cardinality(cart_contents) > 0) AS sessions_with_cart,
        (SELECT count(*) FROM completed) AS completed_purchases
    FROM sessions
)
SELECT *, 100 * sessions_with_cart / total_sessions AS view_to_cart_rate,
    coalesce(100 * completed_purchases / nullif(sessions_with_cart, 0), 0) AS cart_to_purchase_rate,
    100 * completed_purchases / total_sessions AS overall_conversion
FROM counts
WHERE total_sessions > 0
