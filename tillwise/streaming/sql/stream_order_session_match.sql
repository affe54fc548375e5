SELECT transaction_id, session_id, user_id, order_time,
    epoch_us(order_time - started) // 1000000 AS seconds_to_purchase, origin AS referrer, total
FROM completed JOIN sessions USING (session_id, user_id)
WHERE order_time BETWEEN started AND started + INTERVAL 24 HOUR
