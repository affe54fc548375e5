WITH paths AS (
    SELECT session_id, user_id, list({
        'sequence': sequence, 'page_type': page_type, 'duration': view_duration,
        'product_id': product_id, 'category_id': category_id
    } ORDER BY date_trunc('millisecond', view_time), sequence) AS journey
    FROM views WHERE view_time IS NOT NULL GROUP BY ALL
),
carts AS (
    SELECT session_id, user_id,
        list({'product_id': product_id, 'quantity': quantity, 'price': price} ORDER BY product_id) AS cart_items
    FROM cart_lines GROUP BY ALL
)
SELECT transaction_id, user_id, session_id, total AS transaction_total,
    CAST(coalesce(len(items), 0) AS INT) AS items_purchased,
    coalesce(journey, []) AS journey, coalesce(cart_items, []) AS cart_items
FROM typed_orders JOIN sessions USING (session_id, user_id)
LEFT JOIN paths USING (session_id, user_id) LEFT JOIN carts USING (session_id, user_id)
