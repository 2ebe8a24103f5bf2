SELECT * REPLACE (
    CASE WHEN NOT isnan(rating) THEN rating END AS rating,
    CASE WHEN NOT isnan(initial_price) THEN initial_price END AS initial_price,
    CASE WHEN NOT isnan(shipping_fee) THEN shipping_fee END AS shipping_fee
)
FROM listings
