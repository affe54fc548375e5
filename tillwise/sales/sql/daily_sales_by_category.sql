SELECT sale_date, category_id, category_name, revenue, units_sold, transaction_count FROM daily_sales
