WITH offers AS (
    SELECT
        nullif(lower(trim(regexp_replace(category, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS category,
        unnest(list_distinct([
            trim(part, ' ') FOR part IN string_split(upper(regexp_replace(sizes, '[ \t\r\n]+', ' ', 'g')), ',')
        ])) AS size,
        in_stock
    FROM {{drop_duplicate_listings}}
)
SELECT category, size, count(*) AS listing_count, count(*) FILTER (in_stock) AS in_stock_count
FROM offers
WHERE size <> ''
GROUP BY ALL
