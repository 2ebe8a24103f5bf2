SELECT category, round(mean, 2)::DECIMAL(11, 2) AS avg_price FROM {{category_mean_prices}}
