SELECT 'customers' AS table_name, count(*) AS row_count, 8 AS column_count FROM shop_customers
UNION ALL SELECT 'products', count(*), 6 FROM shop_products
UNION ALL SELECT 'orders', count(*), 5 FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 6 FROM shop_order_items
