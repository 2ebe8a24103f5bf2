SELECT strftime(order_date, '%Y-%m') AS month, sum(total_amount)::DECIMAL(22, 2) AS total_sales
FROM shop_orders
GROUP BY ALL
ORDER BY month NULLS FIRST
