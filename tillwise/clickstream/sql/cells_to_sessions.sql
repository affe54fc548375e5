SELECT row_key, split_part(row_key, '|', 1) AS user_id,
    max(cell_value) FILTER (name = 'session:session_id') AS session_id,
    max(instant(cell_value)) FILTER (name = 'session:start_time') AS start_time,
    max(TRY_CAST(regexp_extract(cell_value, '^[+-]?\d+$') AS INT))
        FILTER (name = 'session:duration_seconds') AS duration_seconds,
    max(cell_value) FILTER (name = 'session:conversion_status') AS conversion_status,
    max(cell_value) FILTER (name = 'session:referrer') AS referrer,
    max(cell_value) FILTER (name = 'geo:state') AS state,
    max(cell_value) FILTER (name = 'device:type') AS device_type,
    count(*) FILTER (starts_with(name, 'activity:pv_')) AS page_views,
    bool_or(starts_with(name, 'activity:cart_')) AS has_cart
FROM (SELECT *, family || ':' || qualifier AS name FROM cells)
GROUP BY row_key
