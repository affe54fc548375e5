SELECT product_id, since AS valid_from, lead(since) OVER history AS valid_to, CAST(price AS DOUBLE) AS price,
    valid_to IS NULL AS is_current, min(since) OVER history AS first_listed
FROM prices
WINDOW history AS (PARTITION BY product_id ORDER BY since)
