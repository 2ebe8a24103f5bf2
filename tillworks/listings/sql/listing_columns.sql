SELECT column_name, ordinal_position::INTEGER AS position, replace(lower(data_type), 'varchar', 'string') AS dtype
FROM information_schema.columns
WHERE table_name = 'listings'
