WITH pages AS (
    SELECT session_id, user_id,
        list({'event_time': event_time, 'page_type': page_type, 'product_id': product_id, 'category_id': category_id}
            ORDER BY event_time, event_id) AS page_views,
        list_sort(list_distinct(list(product_id))) AS viewed_products
    FROM tracked WHERE event_type = 'page_view' GROUP BY ALL
),
carts AS (
    SELECT session_id, user_id,
        list({'product_id': product_id, 'quantity': units, 'price': CAST(unit_price AS DOUBLE)}
            ORDER BY product_id) AS cart
    FROM tracked_lines GROUP BY ALL
)
SELECT session_id, user_id, start_time, end_time, epoch_us(end_time - start_time) // 1000000 AS duration_seconds,
    coalesce(page_views, []) AS page_views, coalesce(viewed_products, []) AS viewed_products, coalesce(cart, []) AS cart
FROM tracked_sessions LEFT JOIN pages USING (session_id, user_id) LEFT JOIN carts USING (session_id, user_id)
