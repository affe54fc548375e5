WITH grid AS (
    SELECT sale_date, category_name
    FROM (SELECT DISTINCT sale_date FROM named_sales JOIN leading_categories USING (category_name)), leading_categories
)
SELECT sale_date, category_name, CAST(revenue AS DOUBLE) AS revenue,
    avg(revenue) OVER (PARTITION BY category_name ORDER BY sale_date ROWS 6 PRECEDING) AS smoothed_revenue
FROM grid LEFT JOIN named_sales USING (sale_date, category_name)
