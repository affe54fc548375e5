WITH written (session_id, user_id, started, family, qualifier, cell_value) AS (
    SELECT session_id, user_id, started, 'session',
        unnest(['session_id', 'duration_seconds', 'conversion_status', 'referrer', 'start_time', 'end_time']),
        unnest([session_id, CAST(duration_seconds AS VARCHAR), conversion_status, referrer, start_time, end_time])
    FROM sessions
    UNION ALL
    SELECT session_id, user_id, started, 'geo', unnest(['city', 'state', 'country', 'ip_address']),
        unnest([coalesce(text, '') FOR text IN [geo_data.city, geo_data.state, geo_data.country, geo_data.ip_address]])
    FROM sessions WHERE geo_data IS NOT NULL
    UNION ALL
    SELECT session_id, user_id, started, 'device', unnest(['type', 'os', 'browser']),
        unnest([coalesce(text, '') FOR text IN [device_profile.type, device_profile.os, device_profile.browser]])
    FROM sessions WHERE device_profile IS NOT NULL
    UNION ALL
    SELECT session_id, user_id, started, 'activity',
        'pv_' || (CAST(9223372036854775807 AS HUGEINT) - epoch_ms(date_trunc('millisecond', view_time)))
            || '_' || coalesce(page_type, '') || printf('_%03d', sequence),
        CAST(json_object('duration', view_duration, 'product_id', product_id, 'category_id', category_id) AS VARCHAR)
    FROM views WHERE view_time IS NOT NULL
    UNION ALL
    SELECT session_id, user_id, started, 'activity', 'cart_' || product_id,
        '{"quantity":' || coalesce(CAST(quantity AS VARCHAR), 'null')
            || ',"price":' || coalesce(CAST(cents(price) AS VARCHAR), 'null') || '}'
    FROM cart_lines
)
SELECT user_id || '|' || (CAST(9223372036854775807 AS HUGEINT) - epoch_ms(date_trunc('millisecond', started)))
        AS row_key,
    family, qualifier, arg_max(cell_value, session_id) AS cell_value
FROM written
WHERE started IS NOT NULL AND cell_value IS NOT NULL
GROUP BY row_key, family, qualifier
