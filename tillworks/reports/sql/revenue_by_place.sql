SELECT
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
    state,
    city,
    count(DISTINCT customer_id) AS buyer_count,
    count(*) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
FROM shop_orders
JOIN shop_customers USING (customer_id)
GROUP BY ROLLUP (state, city)
