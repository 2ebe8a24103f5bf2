FROM {{latest_order_updates}}
UNION ALL
SELECT *, NULL FROM shop_orders ANTI JOIN order_updates USING (order_id)
