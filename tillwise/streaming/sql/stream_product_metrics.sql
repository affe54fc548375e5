SELECT product_id, metric_date, views, carts, purchases, conversion_rate FROM product_days
