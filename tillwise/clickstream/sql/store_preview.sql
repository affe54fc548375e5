SELECT row_key, coalesce(max(cell_value) FILTER (family = 'session' AND qualifier = 'session_id'), 'N/A') AS session_id,
    count(*) AS cells
FROM cells
GROUP BY row_key
ORDER BY row_key
LIMIT 10
