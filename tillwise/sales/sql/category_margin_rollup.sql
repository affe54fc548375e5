SELECT ['subcategory', 'category', 'total'][grouping(category_id) + grouping(subcategory_id) + 1] AS level,
    category_id, subcategory_id, CAST(sum(amount) AS DOUBLE) AS revenue,
    sum(amount * coalesce(profit_margin, 0)) AS profit,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT transaction_id) AS orders
FROM sold
GROUP BY ROLLUP (category_id, subcategory_id)
HAVING count(*) > 0
