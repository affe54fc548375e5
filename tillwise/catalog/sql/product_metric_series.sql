SELECT metric_date, CAST(row_number() OVER (ORDER BY metric_date) AS INT) AS day_number,
    views, carts, purchases, conversion_rate
FROM product_days
WHERE product_id = 'prod_00123'
