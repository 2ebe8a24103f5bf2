WITH sales AS (
    SELECT
        category,
        strftime(order_date, '%Y-%m') AS month,
        product_id,
        product_name,
        sum(quantity)::BIGINT AS units_sold
    FROM shop_order_items
    JOIN shop_orders USING (order_id)
    JOIN shop_products USING (product_id)
    WHERE quantity IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    category,
    month,
    (row_number() OVER (PARTITION BY category, month ORDER BY units_sold DESC, product_id))::INTEGER AS sales_rank,
    product_id,
    product_name,
    units_sold
FROM sales
QUALIFY sales_rank <= 3
