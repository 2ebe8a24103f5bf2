SELECT status, count(*) AS total_orders, sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM shop_orders
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, status NULLS FIRST
