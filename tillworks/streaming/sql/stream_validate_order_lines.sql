FROM (
    SELECT
        item_id,
        line.order_id,
        line.product_id,
        CASE
            WHEN line.order_id IS NOT NULL AND shop_orders.order_id IS NULL THEN 'unknown_order'
            WHEN line.product_id IS NOT NULL AND shop_products.product_id IS NULL THEN 'unknown_product'
            WHEN line.unit_price <= 0 THEN 'invalid_price'
        END AS reason
    FROM shop_order_items AS line
    LEFT JOIN shop_orders USING (order_id)
    LEFT JOIN shop_products USING (product_id)
)
WHERE reason IS NOT NULL
