SELECT customer_id, first_name || ' ' || last_name AS customer_name, sum(total_amount)::DECIMAL(22, 2) AS total_spending
FROM shop_orders
JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY total_spending DESC NULLS LAST, customer_id
LIMIT 5
