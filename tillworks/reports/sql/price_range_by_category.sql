SELECT category, max(unit_price) AS highest_price, min(unit_price) AS lowest_price FROM shop_products GROUP BY ALL
