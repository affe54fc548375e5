SELECT row_key, row_number() OVER (ORDER BY row_key) AS scan_position,
    max(cell_value) FILTER (qualifier = 'type') AS device_type,
    max(cell_value) FILTER (qualifier = 'os') AS os,
    max(cell_value) FILTER (qualifier = 'browser') AS browser
FROM cells
WHERE family = 'device' AND starts_with(row_key, 'user_000042|')
GROUP BY row_key
