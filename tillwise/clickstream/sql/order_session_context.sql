SELECT transaction_id, origin IS NOT NULL AS has_session, origin AS referrer, device_profile.type AS device_type,
    device_profile.os, device_profile.browser, duration_seconds
FROM typed_orders LEFT JOIN sessions USING (session_id, user_id)
