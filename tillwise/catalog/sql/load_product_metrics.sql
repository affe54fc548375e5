SELECT product_id, metric_date, product_id || '|' || strftime(metric_date, '%Y%m%d') AS row_key,
    views, carts, purchases, conversion_rate
FROM product_days
