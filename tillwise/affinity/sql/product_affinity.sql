SELECT product_a, product_b, co_occurrence_count FROM coviews
