SELECT place AS revenue_rank, state, total_users, CAST(revenue AS DOUBLE) AS total_revenue,
    (CAST(revenue * 200 AS HUGEINT) + priced) // (2 * priced) / 100 AS avg_order_value
FROM leading_states
