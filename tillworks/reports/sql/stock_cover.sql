WITH recent_lines AS (
    SELECT product_id, quantity
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    WHERE (SELECT max(order_date) FROM shop_orders) - order_date < 90
)
SELECT
    product_id,
    stock_qty,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    CASE
        WHEN stock_qty IS NOT NULL AND units_sold > 0 THEN greatest(stock_qty, 0)::DOUBLE * 90 / units_sold
    END AS days_of_cover
FROM shop_products
LEFT JOIN recent_lines USING (product_id)
GROUP BY product_id, stock_qty
