SELECT status, count(*) AS total_orders, sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM {{latest_order_updates}}
GROUP BY ALL
