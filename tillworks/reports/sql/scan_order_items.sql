SELECT item_id, order_id, product_id, quantity, unit_price, discount_pct FROM shop_order_items
