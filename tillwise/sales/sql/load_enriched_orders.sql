WITH enriched AS (
    SELECT transaction_id, list({
        'product_id': product_id, 'product_name': name, 'quantity': quantity, 'unit_price': unit_price,
        'subtotal': subtotal, 'category_id': category_id, 'category_name': category_name,
        'profit_margin': profit_margin
    } ORDER BY line_position) AS enriched_items
    FROM lines LEFT JOIN catalog USING (product_id)
    GROUP BY transaction_id
),
in_cents AS (
    SELECT *, CAST(cents(discount) * 100 AS HUGEINT) AS part, CAST(cents(subtotal) * 100 AS HUGEINT) AS whole
    FROM typed_orders
)
SELECT transaction_id, session_id, user_id, order_time, coalesce(enriched_items, []) AS items, subtotal, discount,
    coalesce(CASE WHEN whole > 0 THEN sign(part) * ((20000 * abs(part) + whole) // (2 * whole)) END, 0)
        / 100 AS discount_percentage,
    CAST(0 AS DOUBLE) AS tax, total, payment_method, status
FROM in_cents LEFT JOIN enriched USING (transaction_id)
