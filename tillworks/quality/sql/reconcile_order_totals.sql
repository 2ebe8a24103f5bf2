SELECT
    order_id,
    total_amount,
    count(item_id) AS line_count,
    (CASE WHEN bool_and(net_amount IS NOT NULL) THEN sum(net_amount) END)::DECIMAL(32, 2) AS lines_amount,
    (total_amount - lines_amount)::DECIMAL(33, 2) AS difference,
    CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN difference IS NULL THEN 'incomplete'
        WHEN difference = 0 THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM shop_orders
LEFT JOIN {{lines_with_net_amount}} USING (order_id)
GROUP BY order_id, total_amount
