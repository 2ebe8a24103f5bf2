SELECT title, initial_price, ratings_count, total_amount FROM {{cleaned_listings}}
