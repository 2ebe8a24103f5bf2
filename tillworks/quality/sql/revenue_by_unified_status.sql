SELECT
    coalesce(usual_spelling, status) AS status,
    count(*) AS total_orders,
    sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM shop_orders
LEFT JOIN {{spelling_variants}} ON column_name = 'status' AND spelling = status
GROUP BY 1
