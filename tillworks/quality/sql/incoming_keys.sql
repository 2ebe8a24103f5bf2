SELECT 'customers' AS table_name, row_id, batch_id, 'customer_id' AS key_name, customer_id AS key_value
FROM incoming_customers
UNION ALL SELECT 'products', row_id, batch_id, 'product_id', product_id FROM incoming_products
UNION ALL SELECT 'orders', row_id, batch_id, 'order_id', order_id FROM incoming_orders
UNION ALL SELECT 'order_items', row_id, batch_id, 'item_id', item_id FROM incoming_order_items
