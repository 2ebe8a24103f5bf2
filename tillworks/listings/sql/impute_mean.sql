SELECT * REPLACE (
    coalesce(image_count, avg(image_count) OVER ()) AS image_count,
    coalesce(rating, avg(rating) OVER ()) AS rating,
    coalesce(ratings_count, avg(ratings_count) OVER ()) AS ratings_count,
    coalesce(initial_price, avg(initial_price) OVER ()) AS initial_price,
    coalesce(shipping_fee, avg(shipping_fee) OVER ()) AS shipping_fee
)
FROM {{listings_without_nan}}
