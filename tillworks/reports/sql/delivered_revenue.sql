SELECT sum(total_amount)::DECIMAL(22, 2) AS delivered_revenue FROM {{orders_with_status}}
