SELECT distinct_products, total_pair_instances, possible_pairs,
    coalesce(total_pair_instances / nullif(possible_pairs, 0), 0) AS expected_count_per_pair, observed_max_count
FROM coview_baseline
