WITH accepted AS MATERIALIZED (
    SELECT table_name, batch_id FROM {{load_shop_database}} WHERE accepted
), new_customers AS (
    FROM incoming_customers WHERE batch_id IN (SELECT batch_id FROM accepted WHERE table_name = 'customers')
), new_products AS (
    FROM incoming_products WHERE batch_id IN (SELECT batch_id FROM accepted WHERE table_name = 'products')
), new_orders AS (
    SELECT *, try_cast(total_amount AS DECIMAL(12, 2)) AS amount
    FROM incoming_orders
    WHERE batch_id IN (SELECT batch_id FROM accepted WHERE table_name = 'orders')
), new_lines AS (
    FROM incoming_order_items WHERE batch_id IN (SELECT batch_id FROM accepted WHERE table_name = 'order_items')
), best_customer AS (
    SELECT customer_id, sum(amount)::DECIMAL(22, 2) AS spending
    FROM new_orders
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
    ORDER BY spending DESC NULLS LAST, customer_id
    LIMIT 1
), name_units AS (
    SELECT sum(try_cast(quantity AS INTEGER))::BIGINT AS units
    FROM new_lines
    JOIN new_products USING (product_id)
    GROUP BY product_name
)
SELECT
    (SELECT count(*) FROM new_customers) AS total_customers,
    (SELECT count(*) FROM new_products) AS total_products,
    (SELECT count(*) FROM new_orders) AS total_orders,
    (SELECT count(*) FROM new_lines) AS total_order_items,
    (SELECT count(*) FROM new_orders WHERE status = 'Delivered') AS delivered_orders,
    (SELECT sum(amount)::DECIMAL(22, 2) FROM new_orders WHERE status = 'Delivered') AS delivered_revenue,
    (SELECT customer_id FROM best_customer) AS top_customer_id,
    (SELECT spending FROM best_customer) AS top_customer_spending,
    (SELECT max(units) FROM name_units) AS top_product_units,
    (SELECT count(*) FROM new_products WHERE try_cast(unit_price AS DECIMAL(10, 2)) <= 0) AS invalid_prices,
    (SELECT count(*) FROM new_orders WHERE customer_id IS NULL) AS orphan_orders
