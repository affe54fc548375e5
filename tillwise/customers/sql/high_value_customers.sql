SELECT user_id, geo_data.state, CAST(spent AS DOUBLE) AS total_spent, purchases AS total_purchases
FROM tagged JOIN shop_users USING (user_id)
WHERE list_contains(tags, 'high_value')
