SELECT session_id, user_id, file_name, start_time, coalesce(record ->> 'referrer', 'direct') AS referrer,
    CAST(page_view_count AS INT) AS page_view_count
FROM landed_records
WHERE is_accepted
QUALIFY row_number() OVER (PARTITION BY session_id, user_id ORDER BY file_name DESC, place DESC) = 1
