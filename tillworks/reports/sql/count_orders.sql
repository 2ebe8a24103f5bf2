SELECT count(*) AS total_orders FROM shop_orders
