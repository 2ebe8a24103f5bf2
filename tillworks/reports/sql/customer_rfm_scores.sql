WITH buyers AS (
    SELECT
        customer_id,
        (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(*) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spending
    FROM shop_orders
    JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spending) - 1) // count(*) OVER ())::INTEGER AS spending_score
FROM buyers
