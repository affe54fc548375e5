WITH dated AS (
    SELECT user_id, amount, CAST(date_trunc('week', order_time) AS DATE) AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM completed WHERE order_time IS NOT NULL
),
weeks AS (
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS week_offset,
        count(DISTINCT user_id) AS active_buyers, sum(amount) AS amount
    FROM dated GROUP BY ALL
)
SELECT cohort_week, week_offset, cohort_size, active_buyers, active_buyers / cohort_size AS retention,
    CAST(amount AS DOUBLE) AS revenue,
    sum(amount) OVER (PARTITION BY cohort_week ORDER BY week_offset) / cohort_size AS value_per_buyer
FROM weeks JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_week)
