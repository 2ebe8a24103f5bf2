SELECT count(*) AS delivered_orders FROM {{orders_with_status}}
