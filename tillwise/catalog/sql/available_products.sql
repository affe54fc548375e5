SELECT product_id, name, category_id, base_price, current_stock
FROM shop_products
WHERE is_active AND current_stock > 0
