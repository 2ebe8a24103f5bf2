SELECT DISTINCT * FROM {{listings_without_nan}}
