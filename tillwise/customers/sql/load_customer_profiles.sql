SELECT user_id, instant(registration_date) AS registration_date, instant(last_active) AS last_active,
    CAST(coalesce(spent, 0) AS DOUBLE) AS total_spent, coalesce(purchases, 0) AS total_purchases,
    coalesce(spent / purchases, 0) AS avg_order_value, first_purchase_date, last_purchase_date,
    coalesce(tags, []) AS segmentation_tags
FROM shop_users LEFT JOIN tagged USING (user_id)
