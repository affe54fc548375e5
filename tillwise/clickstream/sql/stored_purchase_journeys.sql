WITH matched AS (
    SELECT transaction_id, min(row_key) AS row_key, total AS transaction_total,
        CAST(coalesce(len(items), 0) AS INT) AS items_purchased
    FROM typed_orders JOIN cells ON cell_value = session_id AND starts_with(row_key, user_id || '|')
    WHERE family = 'session' AND qualifier = 'session_id'
    GROUP BY ALL
)
SELECT *,
    coalesce((
        SELECT list(page_type ORDER BY reversed_ts DESC, sequence, qualifier)
        FROM view_cells WHERE view_cells.row_key = matched.row_key
    ), []) AS page_path,
    coalesce((
        SELECT list(qualifier[6:] ORDER BY qualifier) FROM cart_cells WHERE cart_cells.row_key = matched.row_key
    ), []) AS cart_products
FROM matched
