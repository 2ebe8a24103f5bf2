FROM {{filled_listings}} WHERE rating > 4
