SELECT count(*) AS customer_count FROM shop_customers
