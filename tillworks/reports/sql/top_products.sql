SELECT product_name, sum(quantity)::BIGINT AS units_sold
FROM shop_order_items
JOIN shop_products USING (product_id)
GROUP BY ALL
ORDER BY units_sold DESC NULLS LAST, product_name NULLS FIRST
LIMIT 5
