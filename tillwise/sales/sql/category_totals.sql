SELECT category_name, CAST(sum(revenue) AS DOUBLE) AS revenue, count(*) AS selling_days
FROM named_sales
GROUP BY category_name
