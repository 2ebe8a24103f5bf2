SELECT * EXCLUDE (outcome) FROM {{record_fields}} WHERE outcome IN ('ok', 'padded') ORDER BY record_no LIMIT 5
