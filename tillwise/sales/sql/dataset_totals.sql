SELECT (SELECT count(*) FROM shop_categories) AS category_rows,
    (SELECT count(*) FROM shop_products) AS product_rows,
    (SELECT count(*) FROM shop_users) AS user_rows,
    (SELECT count(*) FROM shop_sessions) AS session_rows,
    (SELECT count(*) FROM shop_transactions) AS transaction_rows,
    (SELECT count(*) FROM sessions) AS sessions,
    (SELECT count(*) FROM typed_orders) AS orders,
    (SELECT CAST(coalesce(sum(current_stock), 0) AS BIGINT) FROM shop_products) AS total_stock,
    (SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) FROM typed_orders) AS total_revenue
