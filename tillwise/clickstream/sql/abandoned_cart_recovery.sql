WITH abandoned AS (
    SELECT product_id, coalesce(quantity, 1) * coalesce(cents(price), 0) AS worth, EXISTS (
        FROM sold
        WHERE sold.user_id = cart_lines.user_id AND sold.product_id = cart_lines.product_id
            AND order_time > ended AND order_time <= ended + INTERVAL 168 HOUR
    ) AS is_recovered
    FROM cart_lines WHERE conversion_status = 'abandoned' AND ended IS NOT NULL
)
SELECT product_id, count(*) AS abandoned_lines, CAST(sum(worth) AS DOUBLE) AS abandoned_value,
    count(*) FILTER (is_recovered) AS recovered_lines,
    CAST(coalesce(sum(worth) FILTER (is_recovered), 0) AS DOUBLE) AS recovered_value
FROM abandoned
GROUP BY product_id
