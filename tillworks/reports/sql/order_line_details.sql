SELECT order_id, product_name, quantity, line.unit_price, discount_pct
FROM shop_order_items AS line
JOIN shop_orders USING (order_id)
JOIN shop_products USING (product_id)
