WITH dated AS (
    SELECT date_trunc('month', order_date) AS first_day, total_amount FROM shop_orders WHERE order_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day FROM dated
), sales AS (
    SELECT first_day, coalesce(sum(total_amount), 0) AS total
    FROM calendar LEFT JOIN dated USING (first_day)
    GROUP BY ALL
)
SELECT
    strftime(this.first_day, '%Y-%m') AS month,
    this.total::DECIMAL(22, 2) AS total_sales,
    (sum(this.total) OVER (ORDER BY this.first_day))::DECIMAL(32, 2) AS running_sales,
    CASE WHEN month_ago.total > 0 THEN (this.total - month_ago.total) / month_ago.total END AS month_growth,
    CASE WHEN year_ago.total > 0 THEN (this.total - year_ago.total) / year_ago.total END AS year_growth
FROM sales AS this
LEFT JOIN sales AS month_ago ON month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN sales AS year_ago ON year_ago.first_day = this.first_day - INTERVAL 12 MONTH
