WITH activity AS (
    SELECT row_key, qualifier, 'page_view' AS kind, page_type, reversed_ts, sequence,
        if(json_valid(cell_value), cell_value, NULL) AS page
    FROM view_cells
    UNION ALL BY NAME
    SELECT row_key, qualifier, 'cart' AS kind, if(json_valid(cell_value), cell_value, NULL) AS item FROM cart_cells
)
SELECT row_key, qualifier, split_part(row_key, '|', 1) AS user_id, kind, page_type, reversed_ts, sequence,
    TRY_CAST(page ->> 'duration' AS INT) AS duration,
    if(kind = 'cart', qualifier[6:], page ->> 'product_id') AS product_id, page ->> 'category_id' AS category_id,
    TRY_CAST(item ->> 'quantity' AS INT) AS quantity, TRY_CAST(item ->> 'price' AS DOUBLE) AS price
FROM activity
