SELECT
    order_id,
    customer_id,
    order_date,
    row_number() OVER in_sequence AS order_number,
    (order_date - lag(order_date) OVER in_sequence)::INTEGER AS days_since_previous,
    (sum(coalesce(total_amount, 0)) OVER in_sequence)::DECIMAL(22, 2) AS spending_to_date
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW in_sequence AS (PARTITION BY customer_id ORDER BY order_date, order_id)
