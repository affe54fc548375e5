SELECT product_id, name, base_price, current_stock, is_active, instant(creation_date) AS creation_date,
    coalesce([{'price': entry.price, 'date': instant(entry.date)} FOR entry IN price_history], []) AS price_history,
    category_id, category_name, subcategory_id, subcategory_name, profit_margin
FROM catalog
