SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id) AS INT) AS trend_rank,
    product_id, count(*) AS views
FROM (
    SELECT product_id, date_trunc('hour', event_time) - to_hours(unnest(range(6))) AS window_start
    FROM on_time WHERE event_type = 'page_view' AND product_id <> ''
)
GROUP BY window_start, product_id
QUALIFY trend_rank <= 5
