SELECT session_id, user_id, product_id, quantity, price, CAST(quantity * cents(price) AS DOUBLE) AS line_value,
    conversion_status
FROM cart_lines
