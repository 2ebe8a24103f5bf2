SELECT count(*) AS total_products FROM shop_products
