SELECT product_id, base_price, CAST(latest AS DOUBLE) AS current_price, priced_since,
    latest IS NOT NULL AND latest IS DISTINCT FROM cents(base_price) AS is_stale
FROM shop_products
LEFT JOIN (SELECT product_id, arg_max(price, since) AS latest, max(since) AS priced_since FROM prices GROUP BY ALL)
    USING (product_id)
