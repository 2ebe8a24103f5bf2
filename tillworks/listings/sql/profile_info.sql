WITH counted AS (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {{listings_without_nan}})
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null_count
)
SELECT column_name, position, dtype, row_count, non_null_count, row_count - non_null_count AS null_count
FROM {{listing_columns}}
JOIN counted USING (column_name)
