WITH RECURSIVE
queue AS MATERIALIZED (
    SELECT transaction_id, line_position, product_id, quantity,
        row_number() OVER (
            PARTITION BY product_id ORDER BY order_time NULLS LAST, transaction_id, line_position
        ) AS place
    FROM lines
),
served (product_id, place, accepted, stock) AS (
    SELECT product_id, CAST(0 AS BIGINT), false, coalesce(current_stock, 0) FROM shop_products
    UNION ALL
    SELECT queue.product_id, queue.place, quantity BETWEEN 1 AND stock,
        stock - if(quantity BETWEEN 1 AND stock, quantity, 0)
    FROM served JOIN queue ON queue.product_id = served.product_id AND queue.place = served.place + 1
)
SELECT transaction_id, line_position, product_id, quantity, coalesce(accepted, false) AS accepted, stock AS stock_after
FROM queue LEFT JOIN served USING (product_id, place)
