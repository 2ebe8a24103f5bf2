WITH versions AS (
    -- Adding zero turns -0.0 into 0.0, so that equal numbers also read alike.
    SELECT
        * REPLACE (rating + 0 AS rating, initial_price + 0 AS initial_price, shipping_fee + 0 AS shipping_fee),
        count(*) AS copies
    FROM {{listings_without_nan}}
    WHERE listing_code IS NOT NULL
    GROUP BY ALL
), differing AS (
    SELECT listing_code, column_name
    FROM (SELECT COLUMNS(* EXCLUDE (copies))::VARCHAR FROM versions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (listing_code))))
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
), named AS (
    SELECT listing_code, string_agg(column_name, ',' ORDER BY position) AS differing_columns
    FROM differing
    JOIN {{listing_columns}} USING (column_name)
    GROUP BY ALL
)
SELECT listing_code, sum(copies)::BIGINT AS row_count, count(*) AS version_count, differing_columns
FROM versions
JOIN named USING (listing_code)
GROUP BY ALL
