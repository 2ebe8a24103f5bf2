-- Every incoming row with its own fault, if any, the unique values that it claims and the parents that it needs.
WITH claims (table_name, turn, row_id, batch_id, claims, needs) AS (
    SELECT 'customers', 1, row_id, batch_id, ['customer ' || customer_id, 'email ' || email], [] FROM incoming_customers
    UNION ALL
    SELECT 'products', 2, row_id, batch_id, ['product ' || product_id], [] FROM incoming_products
    UNION ALL
    SELECT 'orders', 3, row_id, batch_id, ['order ' || order_id], ['customer ' || customer_id] FROM incoming_orders
    UNION ALL
    SELECT 'order_items', 4, row_id, batch_id, ['item ' || item_id], ['order ' || order_id, 'product ' || product_id]
    FROM incoming_order_items
), faults AS (
    SELECT table_name, row_id, max(fault) AS fault
    FROM (
        SELECT table_name, row_id, 'unfit' AS fault FROM {{check_types}}
        UNION ALL
        SELECT table_name, row_id, 'missing' FROM {{check_not_null}}
    )
    GROUP BY ALL
)
SELECT * REPLACE ([need FOR need IN needs IF need IS NOT NULL] AS needs)
FROM claims LEFT JOIN faults USING (table_name, row_id)
