FROM shop_orders WHERE status = 'Delivered'
