WITH RECURSIVE
linked AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM coviews JOIN viewers a ON a.product_id = product_a JOIN viewers b ON b.product_id = product_b
    WHERE co_occurrence_count >= 3 AND 10 * co_occurrence_count >= a.sessions + b.sessions - co_occurrence_count
),
reached (product_id, relative) AS (
    SELECT product_id, product_id FROM linked
    UNION
    SELECT reached.product_id, partner FROM reached JOIN linked ON linked.product_id = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM linked WHERE linked.product_id = reached.product_id) AS links
FROM reached
GROUP BY product_id
