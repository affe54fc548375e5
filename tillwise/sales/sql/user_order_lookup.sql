SELECT transaction_id, session_id, order_time, status, total, CAST(coalesce(len(items), 0) AS INT) AS line_count
FROM typed_orders
WHERE user_id = 'user_000042'
