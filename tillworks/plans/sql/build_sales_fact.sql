SELECT
    item_id,
    line.order_id,
    line.product_id,
    quantity,
    shop_orders.customer_id,
    status,
    strftime(order_date, '%Y-%m') AS month,
    state, product_name, category, net_amount::DECIMAL(22, 2) AS net_amount
FROM {{lines_with_net_amount}} AS line
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)
