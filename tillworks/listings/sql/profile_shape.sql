SELECT count(*) AS row_count, 15 AS column_count FROM listings
