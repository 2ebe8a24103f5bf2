FROM shop_products WHERE unit_price <= 0
