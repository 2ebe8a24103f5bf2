SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count, sum(total_amount)::DECIMAL(22, 2) AS total_sales
FROM {{upsert_orders}}
GROUP BY ALL
