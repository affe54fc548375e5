WITH carts AS (
    SELECT session_id, user_id,
        string_agg(product_id || ' x' || coalesce(CAST(quantity AS VARCHAR), '?'), ', ' ORDER BY product_id) AS cart
    FROM cart_lines GROUP BY ALL
)
SELECT transaction_id,
    CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY date_trunc('millisecond', view_time), sequence) AS INT)
        AS step,
    coalesce(nullif(upper(page_type), ''), 'UNKNOWN') AS page_type, view_duration AS duration,
    CASE
        WHEN product_id <> '' THEN 'product=' || product_id
        WHEN category_id <> '' THEN 'category=' || category_id
        WHEN upper(page_type) IN ('CART', 'CHECKOUT', 'CONFIRMATION') THEN 'cart=[' || coalesce(cart, 'empty') || ']'
        ELSE '-'
    END AS context
FROM typed_orders JOIN views USING (session_id, user_id) LEFT JOIN carts USING (session_id, user_id)
WHERE view_time IS NOT NULL
