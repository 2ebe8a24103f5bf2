WITH cells AS (
    SELECT 'customers' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) ON COLUMNS(*))
    UNION ALL SELECT 'products', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_products) ON COLUMNS(*))
    UNION ALL SELECT 'orders', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) ON COLUMNS(*))
    UNION ALL SELECT 'order_items', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items) ON COLUMNS(*))
), declared AS (
    SELECT replace(table_name, 'shop_', '') AS table_name, column_name AS name, ordinal_position::INTEGER AS position
    FROM information_schema.columns AS known
    WHERE starts_with(known.table_name, 'shop_')
)
SELECT
    table_name,
    name AS column_name,
    position,
    row_count,
    row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM declared
JOIN {{explore_shop_tables}} USING (table_name)
LEFT JOIN cells USING (table_name, name)
GROUP BY table_name, name, position, row_count
