WITH findings (check_name, is_fault) AS (
    SELECT 'unknown_user', user_id NOT IN (SELECT user_id FROM shop_users) FROM typed_orders
    UNION ALL
    SELECT 'unreadable_time', order_time IS NULL FROM typed_orders
    UNION ALL
    SELECT 'no_lines', coalesce(len(items), 0) = 0 FROM typed_orders
    UNION ALL
    SELECT 'unknown_product',
        transaction_id IN (SELECT transaction_id FROM lines ANTI JOIN shop_products USING (product_id))
    FROM typed_orders
    UNION ALL
    SELECT 'subtotal_mismatch', cents(subtotal) IS DISTINCT FROM (
        SELECT coalesce(sum(amount), 0) FROM lines WHERE lines.transaction_id = typed_orders.transaction_id
    )
    FROM typed_orders
    UNION ALL
    SELECT 'total_mismatch', (cents(total) = cents(subtotal) - cents(discount)) IS NOT TRUE FROM typed_orders
    UNION ALL
    SELECT 'unknown_session',
        NOT EXISTS (FROM shop_sessions s WHERE s.session_id = o.session_id AND s.user_id = o.user_id)
    FROM typed_orders o WHERE session_id IS NOT NULL
    UNION ALL
    SELECT 'unknown_category', (category_id IN (SELECT category_id FROM shop_categories)) IS NOT TRUE
    FROM shop_products
)
SELECT check_name, count(is_fault) AS checked, count(*) FILTER (is_fault) AS failed
FROM unnest([
    'unknown_user', 'unreadable_time', 'no_lines', 'unknown_product',
    'subtotal_mismatch', 'total_mismatch', 'unknown_session', 'unknown_category'
]) AS checks (check_name)
LEFT JOIN findings USING (check_name)
GROUP BY check_name
