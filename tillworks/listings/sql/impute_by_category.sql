WITH own_sizes AS (
    SELECT category, sizes AS usual
    FROM listings
    WHERE sizes IS NOT NULL
    GROUP BY category, sizes
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, sizes) = 1
)
SELECT
    listing_code,
    category,
    coalesce(rating, avg(rating) FILTER (category IS NOT NULL) OVER own, avg(rating) OVER ()) AS rating,
    coalesce(
        initial_price, avg(initial_price) FILTER (category IS NOT NULL) OVER own, avg(initial_price) OVER ()
    ) AS initial_price,
    coalesce(
        sizes,
        usual,
        (SELECT sizes FROM listings WHERE sizes IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, sizes LIMIT 1)
    ) AS sizes
FROM {{listings_without_nan}}
LEFT JOIN own_sizes USING (category)
WINDOW own AS (PARTITION BY category)
