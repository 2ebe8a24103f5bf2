FROM (
    SELECT 'orders' AS table_name, order_id AS child_id, 'customer_id' AS column_name, customer_id AS missing_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'order_items', item_id, 'order_id', order_id FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', item_id, 'product_id', product_id
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
)
WHERE missing_id IS NOT NULL
