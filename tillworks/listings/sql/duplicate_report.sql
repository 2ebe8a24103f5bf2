WITH counts AS (
    SELECT
        (SELECT count(*) FROM listings) AS rows_before,
        (SELECT count(*) FROM {{drop_duplicate_listings}}) AS distinct_before,
        (SELECT count(*) FROM {{cleaned_listings}}) AS rows_after
)
SELECT
    rows_before,
    rows_after,
    rows_before - rows_after AS duplicates_removed,
    distinct_before - rows_after AS caused_by_filling
FROM counts
