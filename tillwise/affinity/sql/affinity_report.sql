WITH labels AS (
    SELECT product_id, coalesce(if(length(name) > 25, left(name, 22) || '...', name), 'Unknown') AS label
    FROM shop_products
)
SELECT CAST(row_number() OVER (ORDER BY co_occurrence_count DESC, product_a, product_b) AS INT) AS pair_rank,
    product_a, product_b,
    concat_ws(chr(10), coalesce(a.label, product_a), '+', coalesce(b.label, product_b)) AS pair_label,
    co_occurrence_count, possible_pairs, total_pair_instances / possible_pairs AS expected_count_per_pair
FROM coview_baseline,
    coviews LEFT JOIN labels a ON a.product_id = product_a LEFT JOIN labels b ON b.product_id = product_b
QUALIFY pair_rank <= 5
