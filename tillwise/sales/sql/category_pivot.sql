SELECT sale_date,
    (SELECT list(category_name ORDER BY place) FROM leading_categories) AS category_names,
    (SELECT list(CAST(total AS DOUBLE) ORDER BY place) FROM leading_categories) AS category_totals,
    CAST(sum(revenue) FILTER (place = 1) AS DOUBLE) AS revenue_1,
    CAST(sum(revenue) FILTER (place = 2) AS DOUBLE) AS revenue_2,
    CAST(sum(revenue) FILTER (place = 3) AS DOUBLE) AS revenue_3,
    CAST(sum(revenue) FILTER (place = 4) AS DOUBLE) AS revenue_4,
    CAST(sum(revenue) FILTER (place = 5) AS DOUBLE) AS revenue_5
FROM named_sales JOIN leading_categories USING (category_name)
GROUP BY sale_date
