SELECT report_name, row_count, amount_total::DECIMAL(32, 2) AS amount_total
FROM (
    SELECT 'orders_with_status', count(*), sum(total_amount) FROM {{orders_with_status}}
    UNION ALL SELECT 'products_above_price', count(*), sum(unit_price) FROM {{products_above_price}}
    UNION ALL SELECT 'customers_joined_in', count(*), NULL FROM {{customers_joined_in}}
    UNION ALL SELECT 'orders_in_range', count(*), sum(total_amount) FROM {{orders_in_range}}
    UNION ALL SELECT 'count_orders', count(*), NULL FROM {{count_orders}}
    UNION ALL SELECT 'delivered_revenue', count(*), sum(delivered_revenue) FROM {{delivered_revenue}}
    UNION ALL SELECT 'avg_price_by_category', count(*), sum(avg_price) FROM {{avg_price_by_category}}
    UNION ALL SELECT 'revenue_by_status', count(*), sum(revenue) FROM {{revenue_by_status}}
    UNION ALL SELECT 'price_range_by_category', count(*), sum(highest_price) FROM {{price_range_by_category}}
    UNION ALL SELECT 'categories_above_avg_price', count(*), sum(avg_price) FROM {{categories_above_avg_price}}
    UNION ALL SELECT 'orders_with_customer', count(*), sum(total_amount) FROM {{orders_with_customer}}
    UNION ALL SELECT 'customers_with_orders', count(*), NULL FROM {{customers_with_orders}}
    UNION ALL SELECT 'order_line_details', count(*), sum(unit_price) FROM {{order_line_details}}
    UNION ALL SELECT 'top_customers', count(*), sum(total_spending) FROM {{top_customers}}
    UNION ALL SELECT 'monthly_sales', count(*), sum(total_sales) FROM {{monthly_sales}}
    UNION ALL SELECT 'top_products', count(*), NULL FROM {{top_products}}
) AS reports (report_name, row_count, amount_total)
