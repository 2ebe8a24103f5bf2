SELECT *, min(item_id) OVER (PARTITION BY order_id, product_id, quantity, unit_price, discount_pct) AS first_item_id
FROM shop_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY first_item_id < item_id
