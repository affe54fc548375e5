SELECT user_id, category_name AS preferred_category, count(*) AS category_lines,
    CAST(sum(count(*)) OVER (PARTITION BY user_id) AS BIGINT) AS total_lines
FROM sold
WHERE category_name IS NOT NULL
GROUP BY user_id, category_name
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY category_lines DESC, category_name) = 1
