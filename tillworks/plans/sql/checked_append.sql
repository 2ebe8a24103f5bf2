WITH stored (claim) AS (
    SELECT unnest(['customer ' || customer_id, 'email ' || email]) FROM shop_customers
    UNION ALL SELECT 'product ' || product_id FROM shop_products
    UNION ALL SELECT 'order ' || order_id FROM shop_orders
    UNION ALL SELECT 'item ' || item_id FROM shop_order_items
)
FROM {{batches_one_by_one}}
