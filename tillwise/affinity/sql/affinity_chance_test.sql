SELECT c AS co_occurrence_count, observed_pairs,
    CAST(sum(observed_pairs) OVER (ORDER BY c DESC) AS BIGINT) AS observed_at_least,
    (ln(possible_pairs) - mean + c * ln(mean) - lgamma(c + 1)) / ln(10) AS log10_expected_pairs
FROM (SELECT co_occurrence_count AS c, count(*) AS observed_pairs FROM coviews GROUP BY c),
    (SELECT possible_pairs, total_pair_instances / nullif(possible_pairs, 0) AS mean FROM coview_baseline)
