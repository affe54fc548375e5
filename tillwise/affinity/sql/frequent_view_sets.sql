WITH RECURSIVE
common AS MATERIALIZED (
    SELECT session_id, user_id, product_id FROM viewed JOIN viewers USING (product_id) WHERE sessions >= 10
),
subsets (session_id, user_id, products) AS (
    SELECT session_id, user_id, [product_id] FROM common
    UNION ALL
    SELECT session_id, user_id, list_append(products, product_id) AS grown
    FROM subsets JOIN common USING (session_id, user_id)
    WHERE len(products) < 4 AND product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10
)
SELECT products, CAST(len(products) AS INT) AS set_size, count(*) AS sessions, count(*) / viewing_sessions AS support
FROM subsets, viewing
WHERE len(products) >= 2
GROUP BY products, viewing_sessions
