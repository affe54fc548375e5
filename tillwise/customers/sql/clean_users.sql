SELECT user_id, geo_data.city, geo_data.state, geo_data.country,
    instant(registration_date) AS registration_date, instant(last_active) AS last_active
FROM shop_users
