-- Means to six places, worked out in whole millionths because a decimal average would be a double.
WITH totals AS (
    SELECT category, (sum(unit_price) * 1000000)::HUGEINT AS millionths, nullif(count(unit_price), 0) AS prices
    FROM shop_products
    GROUP BY category
)
SELECT
    category,
    (sign(millionths) * ((2 * abs(millionths) + prices) // (2 * prices)))::DECIMAL(20, 0) * 0.000001 AS mean
FROM totals
