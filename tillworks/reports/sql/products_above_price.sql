SELECT product_name, category, unit_price FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000
