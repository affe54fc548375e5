WITH bought AS (SELECT DISTINCT transaction_id, product_id FROM sold WHERE product_id IS NOT NULL),
holding AS (SELECT product_id, count(*) AS baskets FROM bought GROUP BY product_id),
rules AS (
    SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS orders_both
    FROM bought a JOIN bought b USING (transaction_id)
    WHERE a.product_id <> b.product_id GROUP BY ALL HAVING orders_both >= 3
)
SELECT rules.*, orders_both / a.baskets AS confidence,
    orders_both / a.baskets * (SELECT count(DISTINCT transaction_id) FROM bought) / b.baskets AS lift,
    coalesce(co_occurrence_count, 0) AS co_view_sessions
FROM rules JOIN holding a ON a.product_id = antecedent JOIN holding b ON b.product_id = consequent
LEFT JOIN coviews ON product_a = least(antecedent, consequent) AND product_b = greatest(antecedent, consequent)
