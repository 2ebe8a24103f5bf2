WITH literals (table_name, row_id, column_name, literal) AS (
    SELECT 'customers', row_id, name, value
    FROM (UNPIVOT incoming_customers ON first_name, last_name, email, city, state, join_date, is_premium)
    UNION ALL
    SELECT 'products', row_id, name, value
    FROM (UNPIVOT incoming_products ON product_name, category, brand, unit_price, stock_qty)
    UNION ALL
    SELECT 'orders', row_id, name, value FROM (UNPIVOT incoming_orders ON order_date, status, total_amount)
    UNION ALL
    SELECT 'order_items', row_id, name, value FROM (UNPIVOT incoming_order_items ON quantity, unit_price, discount_pct)
), shaped AS (
    SELECT *, regexp_full_match(literal, '[+-]?[0-9]+(\.[0-9]+)?') AS is_decimal FROM literals
)
SELECT table_name, row_id, column_name, literal
FROM shaped
WHERE NOT CASE
    WHEN column_name IN ('email', 'product_name') THEN length(literal) <= 100
    WHEN column_name = 'status' THEN length(literal) <= 20
    WHEN column_name IN ('join_date', 'order_date')
        THEN regexp_full_match(literal, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') AND try_cast(literal AS DATE) IS NOT NULL
    WHEN column_name = 'is_premium' THEN lower(literal) IN ('true', 'false', 'default', '1', '0')
    WHEN column_name IN ('stock_qty', 'quantity')
        THEN regexp_full_match(literal, '[+-]?[0-9]+') AND try_cast(literal AS INTEGER) IS NOT NULL
    WHEN column_name = 'unit_price' THEN is_decimal AND abs(try_cast(literal AS DECIMAL(38, 2))) < 1e8 IS TRUE
    WHEN column_name = 'total_amount' THEN is_decimal AND abs(try_cast(literal AS DECIMAL(38, 2))) < 1e10 IS TRUE
    WHEN column_name = 'discount_pct' THEN is_decimal AND abs(try_cast(literal AS DECIMAL(38, 2))) < 1e3 IS TRUE
    ELSE length(literal) <= 50
END
