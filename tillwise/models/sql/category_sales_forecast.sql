WITH counted AS (SELECT * FROM sold WHERE sale_date IS NOT NULL AND category_id IS NOT NULL),
span AS (SELECT min(sale_date) AS first_day, max(sale_date) - first_day AS days FROM counted),
history AS (
    SELECT category_id, t, CAST(coalesce(revenue, 0) AS DOUBLE) AS y,
        avg(t) OVER weekday AS mean_t, avg(y) OVER weekday AS mean_y
    FROM (
        SELECT category_id, t, first_day + CAST(t AS INT) AS sale_date
        FROM (SELECT DISTINCT category_id FROM counted), (SELECT first_day, unnest(range(days)) AS t FROM span)
    )
    LEFT JOIN (SELECT category_id, sale_date, sum(amount) AS revenue FROM counted GROUP BY ALL)
        USING (category_id, sale_date)
    WINDOW weekday AS (PARTITION BY category_id, t % 7)
),
slopes AS (SELECT category_id, regr_slope(y - mean_y, t - mean_t) AS slope FROM history GROUP BY category_id)
SELECT category_id, first_day + CAST(t + 7 AS INT) AS forecast_date,
    greatest(mean_y + slope * (t + 7 - mean_t), 0) AS forecast_revenue
FROM span, history JOIN slopes USING (category_id)
WHERE days >= 14 AND t >= days - 7
