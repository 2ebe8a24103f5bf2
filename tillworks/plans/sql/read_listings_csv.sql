WITH fields AS {{record_fields}}, unfit AS (
    SELECT record_no
    FROM (UNPIVOT fields ON image_count, rating, ratings_count, initial_price, in_stock, shipping_fee)
    WHERE NOT CASE
        WHEN name = 'in_stock' THEN lower(value) IN ('true', 'false')
        WHEN name IN ('image_count', 'ratings_count')
            THEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    END
)
SELECT * REPLACE (
    try_cast(image_count AS BIGINT) AS image_count,
    try_cast(rating AS DOUBLE) AS rating,
    try_cast(ratings_count AS BIGINT) AS ratings_count,
    try_cast(initial_price AS DOUBLE) AS initial_price,
    try_cast(in_stock AS BOOLEAN) AS in_stock,
    try_cast(shipping_fee AS DOUBLE) AS shipping_fee
)
FROM fields
ANTI JOIN unfit USING (record_no)
UNION ALL BY NAME
SELECT DISTINCT record_no, 'unfit' AS outcome FROM unfit
