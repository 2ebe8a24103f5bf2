SELECT *, round(quantity * unit_price::DECIMAL(24, 2) * (100 - coalesce(discount_pct, 0)) * 0.01, 2) AS net_amount
FROM shop_order_items
