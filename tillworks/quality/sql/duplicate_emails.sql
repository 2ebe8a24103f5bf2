SELECT email, count(*) AS email_count FROM shop_customers GROUP BY ALL HAVING email_count >= 2
