SELECT 'customer_count' AS check_name, count(*) AS value, NULL::BOOLEAN AS passed FROM shop_customers
UNION ALL SELECT 'product_count', count(*), NULL FROM shop_products
UNION ALL SELECT 'duplicate_emails', count(*), count(*) = 0 FROM {{duplicate_emails}}
UNION ALL SELECT 'invalid_prices', count(*), count(*) = 0 FROM {{invalid_prices}}
UNION ALL SELECT 'orphan_orders', count(*), count(*) = 0 FROM {{orphan_orders}}
UNION ALL SELECT 'delivered_orders', count(*), NULL FROM {{orders_with_status}}
