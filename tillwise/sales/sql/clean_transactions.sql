SELECT transaction_id, session_id, user_id, order_time, items, subtotal, discount, total, payment_method, status
FROM typed_orders
