SELECT email, incoming_count, coalesce(known, 0) AS stored_count
FROM (SELECT email, count(*) AS incoming_count FROM incoming_customers WHERE email IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT email, count(*) AS known FROM shop_customers GROUP BY ALL) USING (email)
WHERE incoming_count + stored_count >= 2
