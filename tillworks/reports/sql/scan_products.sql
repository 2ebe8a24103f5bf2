SELECT product_id, product_name, category, brand, unit_price, stock_qty FROM shop_products
