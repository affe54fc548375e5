SELECT 'standalone' AS source, transaction_id, session_id, user_id, order_time,
    CAST(coalesce(len(items), 0) AS INT) AS line_count, total, status
FROM typed_orders WHERE session_id IS NULL
UNION ALL
SELECT 'session', NULL, session_id, user_id, order_time, CAST(len(items) AS INT),
    CAST(subtotal - discount AS DOUBLE), 'completed'
FROM tracked_orders
