WITH accounts AS (
    SELECT customer_id, is_premium, count(order_id) AS orders, coalesce(sum(total_amount), 0) AS spent
    FROM shop_customers
    LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
)
SELECT
    CASE orders WHEN 0 THEN 'none' WHEN 1 THEN 'one_time' ELSE 'repeat' END AS buyer_type,
    is_premium,
    count(*) AS customer_count,
    sum(orders)::BIGINT AS order_count,
    sum(spent)::DECIMAL(22, 2) AS revenue,
    sum(spent)::DOUBLE / count(*) AS revenue_per_customer
FROM accounts
GROUP BY ALL
