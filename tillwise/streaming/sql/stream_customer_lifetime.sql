SELECT user_id, CAST(coalesce(spent, 0) AS DOUBLE) AS total_spent, coalesce(purchases, 0) AS total_purchases,
    coalesce(spent / purchases, 0) AS avg_order_value, first_purchase_date, last_purchase_date
FROM shop_users LEFT JOIN buyers USING (user_id)
