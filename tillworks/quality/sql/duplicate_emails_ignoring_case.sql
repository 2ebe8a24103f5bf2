SELECT
    min(customer_id) AS first_customer_id,
    arg_min(email, customer_id) AS email,
    count(*) AS email_count,
    count(DISTINCT customer.email) AS spelling_count
FROM shop_customers AS customer
GROUP BY lower(strip_accents(customer.email))
HAVING email_count >= 2
