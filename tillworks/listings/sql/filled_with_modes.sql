-- The listing rows that the enclosing statement names "unfilled", with the gaps of text and boolean columns filled.
WITH frequencies AS (
    SELECT name, value, count(*) AS copies
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM unfilled) ON COLUMNS(*))
    GROUP BY ALL
), modes AS (
    FROM frequencies QUALIFY row_number() OVER (PARTITION BY name ORDER BY copies DESC, value) = 1
)
SELECT * REPLACE (
    coalesce(listing_code, (SELECT value FROM modes WHERE name = 'listing_code')) AS listing_code,
    coalesce(title, (SELECT value FROM modes WHERE name = 'title')) AS title,
    coalesce(category, (SELECT value FROM modes WHERE name = 'category')) AS category,
    coalesce(seller, (SELECT value FROM modes WHERE name = 'seller')) AS seller,
    coalesce(model_no, (SELECT value FROM modes WHERE name = 'model_no')) AS model_no,
    coalesce(final_price, (SELECT value FROM modes WHERE name = 'final_price')) AS final_price,
    coalesce(in_stock, (SELECT value = 'true' FROM modes WHERE name = 'in_stock')) AS in_stock,
    coalesce(sizes, (SELECT value FROM modes WHERE name = 'sizes')) AS sizes,
    coalesce(listed_on, (SELECT value FROM modes WHERE name = 'listed_on')) AS listed_on,
    coalesce(description, (SELECT value FROM modes WHERE name = 'description')) AS description
)
FROM unfilled
