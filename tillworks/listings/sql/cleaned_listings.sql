SELECT DISTINCT *, initial_price * ratings_count AS total_amount FROM {{filled_listings}}
