SELECT product_id,
    CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
    CAST(coalesce(sum(carts), 0) AS BIGINT) AS total_cart_adds,
    CAST(coalesce(sum(purchases), 0) AS BIGINT) AS total_purchases,
    coalesce(sign(total_purchases) * ((20000 * abs(total_purchases) + total_views) // nullif(2 * total_views, 0)), 0)
        / 100 AS conversion_rate
FROM shop_products LEFT JOIN product_days USING (product_id)
GROUP BY product_id
