SELECT shop_orders.*, join_date, (join_date - order_date)::INTEGER AS days_early
FROM shop_orders
JOIN shop_customers USING (customer_id)
WHERE order_date < join_date
