SELECT transaction_id, line_position, product_id, unit_price, CAST(listed AS DOUBLE) AS list_price,
    CAST(cents(unit_price) - listed AS DOUBLE) AS price_difference
FROM (
    SELECT *, (
        SELECT arg_max(price, since) FROM prices WHERE prices.product_id = sold.product_id AND since <= order_time
    ) AS listed
    FROM sold
)
