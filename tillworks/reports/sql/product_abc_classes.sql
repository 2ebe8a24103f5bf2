WITH revenues AS (
    SELECT product_id, coalesce(sum(net_amount), 0)::DECIMAL(32, 2) AS net_revenue
    FROM shop_products
    LEFT JOIN {{lines_with_net_amount}} USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS revenue_rank,
        sum(net_revenue) OVER best_first - net_revenue AS ahead,
        sum(greatest(net_revenue, 0)) OVER () AS total
    FROM revenues
    WINDOW best_first AS (ORDER BY net_revenue DESC, product_id)
)
SELECT
    product_id,
    net_revenue,
    revenue_rank,
    CASE
        WHEN net_revenue <= 0 THEN 'C'
        WHEN ahead < 0.80 * total THEN 'A'
        WHEN ahead < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
