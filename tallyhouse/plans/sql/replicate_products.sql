SELECT product_id, name, category, money AS price, created_at FROM loaded_products
