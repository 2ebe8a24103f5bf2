SELECT title, rating, final_price FROM {{filled_listings}}
