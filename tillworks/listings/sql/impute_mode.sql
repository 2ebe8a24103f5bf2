WITH unfilled AS {{listings_without_nan}}
FROM {{filled_with_modes}}
