SELECT session_id, user_id, order_time, items, CAST(subtotal AS DOUBLE) AS subtotal,
    CAST(discount AS DOUBLE) AS discount, CAST(subtotal - discount AS DOUBLE) AS total, 'completed' AS status
FROM tracked_orders
