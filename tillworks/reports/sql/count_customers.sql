SELECT count(*) AS total_customers FROM shop_customers
