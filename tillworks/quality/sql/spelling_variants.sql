WITH labels (table_name, column_name, spelling) AS (
    SELECT 'customers', name, value FROM (UNPIVOT shop_customers ON city, state)
    UNION ALL SELECT 'products', name, value FROM (UNPIVOT shop_products ON category, brand)
    UNION ALL SELECT 'orders', 'status', status FROM shop_orders
), counted AS (
    SELECT
        *,
        lower(strip_accents(trim(regexp_replace(spelling, '[ \t\r\n]+', ' ', 'g'), ' '))) AS plain,
        count(*) AS row_count
    FROM labels
    GROUP BY ALL
)
SELECT
    * EXCLUDE (plain),
    first_value(spelling) OVER (PARTITION BY column_name, plain ORDER BY row_count DESC, spelling) AS usual_spelling
FROM counted
WHERE plain <> ''
QUALIFY spelling <> usual_spelling
