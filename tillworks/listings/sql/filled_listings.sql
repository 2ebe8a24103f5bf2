WITH unfilled AS {{impute_mean}}
FROM {{filled_with_modes}}
