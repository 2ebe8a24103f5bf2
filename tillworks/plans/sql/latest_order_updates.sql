SELECT order_id, customer_id, order_date, status, total_amount, update_id AS last_update_id
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
