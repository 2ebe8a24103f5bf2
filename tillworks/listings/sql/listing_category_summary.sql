SELECT
    category,
    count(*) AS listing_count,
    count(*) FILTER (rating > 4) AS high_rated_count,
    avg(rating) AS avg_rating,
    avg(initial_price) AS avg_initial_price,
    sum(total_amount) AS total_amount
FROM {{cleaned_listings}}
GROUP BY ALL
