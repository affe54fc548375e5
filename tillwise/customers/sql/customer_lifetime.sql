SELECT user_id, CAST(spent AS DOUBLE) AS total_spent, purchases AS total_purchases,
    spent / purchases AS avg_order_value, first_purchase_date, last_purchase_date
FROM buyers
