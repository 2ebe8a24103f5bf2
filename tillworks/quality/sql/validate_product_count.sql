SELECT count(*) AS product_count FROM shop_products
