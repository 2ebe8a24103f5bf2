SELECT
    table_name,
    key_value,
    count(*) AS row_count,
    count(DISTINCT batch_id) AS batch_count,
    min(row_id) AS first_row_id
FROM {{incoming_keys}}
GROUP BY table_name, key_value
HAVING row_count > 1 OR key_value IS NULL
