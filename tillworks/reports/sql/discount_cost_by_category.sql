SELECT
    category,
    count(*) AS line_count,
    count(*) FILTER (discount_pct > 0) AS discounted_lines,
    sum(quantity * line.unit_price::DECIMAL(24, 2))::DECIMAL(32, 2) AS gross_revenue,
    sum(net_amount)::DECIMAL(32, 2) AS net_revenue,
    (gross_revenue - net_revenue)::DECIMAL(32, 2) AS discount_cost
FROM {{lines_with_net_amount}} AS line
JOIN shop_products USING (product_id)
WHERE net_amount IS NOT NULL
GROUP BY category
