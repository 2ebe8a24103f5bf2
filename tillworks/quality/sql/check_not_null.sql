SELECT table_name, row_id, key_name AS column_name, batch_id FROM {{incoming_keys}} WHERE key_value IS NULL
UNION ALL
SELECT 'customers', row_id, name, batch_id
FROM incoming_customers UNPIVOT INCLUDE NULLS (value FOR name IN (first_name, last_name, email, city, state, join_date))
WHERE value IS NULL
