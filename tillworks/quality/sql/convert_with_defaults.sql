SELECT * EXCLUDE (batch_id) REPLACE (
    try_cast(join_date AS DATE) AS join_date,
    lower(is_premium) IN ('true', '1') AS is_premium
)
FROM incoming_customers
WHERE row_id NOT IN (SELECT row_id FROM {{check_types}} WHERE table_name = 'customers')
