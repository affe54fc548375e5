SELECT a.product_id,
    CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INT)
        AS recommendation_rank,
    b.product_id AS recommended_id, count(*) AS co_occurrence_count, count(*) / viewers.sessions AS share
FROM viewed a JOIN viewed b USING (session_id, user_id) JOIN viewers ON viewers.product_id = a.product_id
WHERE a.product_id <> b.product_id
    AND b.product_id IN (SELECT product_id FROM shop_products WHERE is_active AND current_stock > 0)
GROUP BY a.product_id, b.product_id, viewers.sessions
QUALIFY recommendation_rank <= 5
