WITH held AS {{order_products}}, pairs AS (
    SELECT a.order_id, a.product_id AS product_a, b.product_id AS product_b
    FROM held AS a
    JOIN held AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b) >= 5
), triples AS (
    SELECT pairs.*, held.product_id AS product_c
    FROM pairs
    JOIN held ON pairs.order_id = held.order_id AND product_b < held.product_id
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b, product_c) >= 5
)
SELECT product_a, product_b, product_c, NULL::BIGINT AS product_d, count(*) AS order_count FROM triples GROUP BY ALL
UNION ALL
SELECT product_a, product_b, product_c, held.product_id, count(*)
FROM triples
JOIN held ON triples.order_id = held.order_id AND product_c < held.product_id
GROUP BY ALL
HAVING count(*) >= 5
