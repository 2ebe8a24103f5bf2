SELECT customer_id, first_name, last_name, order_id, status
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
