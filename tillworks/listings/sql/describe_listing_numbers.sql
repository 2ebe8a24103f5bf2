WITH numbers AS (
    UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM {{select_numeric_columns}}) ON COLUMNS(*)
)
SELECT
    column_name,
    count(value) AS present_count,
    (SELECT count(*) FROM listings) - count(value) AS missing_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    min(value) AS min_value,
    median(value) AS median_value,
    max(value) AS max_value
FROM {{listing_columns}}
LEFT JOIN numbers ON name = column_name AND NOT isnan(value)
WHERE dtype IN ('bigint', 'double')
GROUP BY column_name
