WITH members AS (
    SELECT customer_id, join_date, count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
    FROM shop_customers
)
SELECT
    strftime(join_date, '%Y-%m') AS cohort_month,
    date_diff('month', join_date, order_date)::INTEGER AS month_offset,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM members
JOIN shop_orders USING (customer_id)
WHERE month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
