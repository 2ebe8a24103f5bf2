WITH RECURSIVE traits AS (
    SELECT customer_id, list_transform(trait, lambda part: lower(trim(part, ' '))) AS folded
    FROM (SELECT customer_id, unnest([[email], [first_name, last_name, city, state]]) AS trait FROM shop_customers)
    WHERE NOT list_contains(folded, '')
), stars AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY folded) AS first_id FROM traits
), links (one, other) AS (
    SELECT customer_id, first_id FROM stars UNION SELECT first_id, customer_id FROM stars
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
