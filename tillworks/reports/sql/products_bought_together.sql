WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM {{order_products}}
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS order_count,
    count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM held AS a
JOIN held AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.orders, b.orders
HAVING order_count >= 5
