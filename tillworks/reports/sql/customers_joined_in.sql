SELECT first_name, last_name, state, join_date
FROM shop_customers
WHERE state = 'Maharashtra' AND year(join_date) = 2024
