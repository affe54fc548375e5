SELECT place AS revenue_rank, state, coalesce(region_name, state) AS region, revenue / 1000000 AS revenue_millions,
    per_user AS revenue_per_user,
    (max(revenue) OVER () / min(revenue) OVER () - 1) * 100 AS revenue_spread,
    (max(total_users) OVER () / min(total_users) OVER () - 1) * 100 AS user_spread,
    (max(per_user) OVER () / min(per_user) OVER () - 1) * 100 AS per_user_spread
FROM (SELECT *, revenue / total_users AS per_user FROM leading_states) LEFT JOIN region_names USING (state)
