WITH winners AS (
    SELECT
        product_id, product_name, category, brand,
        try_cast(unit_price AS DECIMAL(10, 2)) AS unit_price, try_cast(stock_qty AS INTEGER) AS stock_qty
    FROM incoming_products
    WHERE product_id IS NOT NULL AND row_id NOT IN (SELECT row_id FROM {{check_types}} WHERE table_name = 'products')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id)
), changes AS (
    FROM winners EXCEPT FROM shop_products
)
SELECT *, CASE WHEN product_id IN (SELECT product_id FROM shop_products) THEN 'updated' ELSE 'inserted' END AS action
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM shop_products ANTI JOIN changes USING (product_id)
