WITH pairs (relationship, child, pointer, parent) AS (
    SELECT 'orders.customer_id', c.order_id, c.customer_id, p.customer_id
    FROM shop_orders AS c FULL JOIN shop_customers AS p ON c.customer_id = p.customer_id
    UNION ALL
    SELECT 'order_items.order_id', c.item_id, c.order_id, p.order_id
    FROM shop_order_items AS c FULL JOIN shop_orders AS p ON c.order_id = p.order_id
    UNION ALL
    SELECT 'order_items.product_id', c.item_id, c.product_id, p.product_id
    FROM shop_order_items AS c FULL JOIN shop_products AS p ON c.product_id = p.product_id
), weighed AS (
    SELECT *, count(child) OVER (PARTITION BY relationship, parent) AS siblings FROM pairs
)
SELECT
    relationship,
    count(child) FILTER (parent IS NOT NULL) AS matched_children,
    count(child) FILTER (pointer IS NULL) AS null_children,
    count(pointer) FILTER (parent IS NULL) AS orphan_children,
    count(parent) FILTER (child IS NULL) AS childless_parents,
    coalesce(max(siblings) FILTER (parent IS NOT NULL), 0) AS max_children
FROM (VALUES ('orders.customer_id'), ('order_items.order_id'), ('order_items.product_id')) AS declared (relationship)
LEFT JOIN weighed USING (relationship)
GROUP BY relationship
