-- A row of nothing but gaps, filled along with the past listings, shows every column's fill value.
WITH past AS (
    FROM {{listings_without_nan}} UNION ALL BY NAME SELECT true AS is_blank
), unfilled AS (
    SELECT * REPLACE (
        avg(image_count) OVER () AS image_count,
        avg(rating) OVER () AS rating,
        avg(ratings_count) OVER () AS ratings_count,
        avg(initial_price) OVER () AS initial_price,
        avg(shipping_fee) OVER () AS shipping_fee
    )
    FROM past
), filled AS (
    SELECT DISTINCT
        coalesce(own.listing_code, filler.listing_code) AS listing_code,
        coalesce(own.image_count, filler.image_count) AS image_count,
        coalesce(own.title, filler.title) AS title,
        coalesce(own.category, filler.category) AS category,
        coalesce(own.seller, filler.seller) AS seller,
        coalesce(own.model_no, filler.model_no) AS model_no,
        coalesce(own.rating, filler.rating) AS rating,
        coalesce(own.ratings_count, filler.ratings_count) AS ratings_count,
        coalesce(own.initial_price, filler.initial_price) AS initial_price,
        coalesce(own.final_price, filler.final_price) AS final_price,
        coalesce(own.in_stock, filler.in_stock) AS in_stock,
        coalesce(own.sizes, filler.sizes) AS sizes,
        coalesce(own.listed_on, filler.listed_on) AS listed_on,
        coalesce(own.description, filler.description) AS description,
        coalesce(own.shipping_fee, filler.shipping_fee) AS shipping_fee
    FROM {{read_listings_csv}} AS own
    JOIN {{filled_with_modes}} AS filler ON filler.is_blank
    WHERE outcome IN ('ok', 'padded')
)
SELECT *, initial_price * ratings_count AS total_amount FROM filled
