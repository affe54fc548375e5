SELECT n AS buyers,
    CAST(coalesce(spend_high, 0) AS DOUBLE) AS spend_high, CAST(coalesce(spend_mid, 0) AS DOUBLE) AS spend_mid,
    coalesce(count_high, 0) AS count_high, coalesce(count_mid, 0) AS count_mid
FROM thresholds
