SELECT product_a, product_b, co_occurrence_count, a.sessions AS sessions_a, b.sessions AS sessions_b,
    co_occurrence_count * viewing_sessions / (sessions_a * sessions_b) AS lift, log2(lift) AS pmi
FROM viewing, coviews JOIN viewers a ON a.product_id = product_a JOIN viewers b ON b.product_id = product_b
WHERE co_occurrence_count >= 3
