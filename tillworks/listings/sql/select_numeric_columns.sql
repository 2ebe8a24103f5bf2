SELECT image_count, rating, ratings_count, initial_price, shipping_fee FROM listings
