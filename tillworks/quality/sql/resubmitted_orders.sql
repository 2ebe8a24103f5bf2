SELECT *, min(order_id) OVER (PARTITION BY customer_id, order_date, total_amount) AS first_order_id
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
QUALIFY first_order_id < order_id
