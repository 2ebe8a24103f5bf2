SELECT count(*) AS total_order_items FROM shop_order_items
