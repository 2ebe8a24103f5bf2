WITH tidied AS (
    SELECT
        listing_code,
        rating,
        nullif(
            trim(regexp_replace(COLUMNS('^(title|category|final_price|listed_on)$'), '[ \t\r\n]+', ' ', 'g'), ' '), ''
        ) AS "\0"
    FROM listings
), parsed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(listed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(listed_on, '%Y-%m-%d')
            WHEN regexp_full_match(listed_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(listed_on, '%d/%m/%Y')
        END AS day,
        regexp_extract(final_price, '^(?:₹|Rs\.)? ?([0-9][0-9,]*(?:\.[0-9][0-9]?)?)$', 1) AS amount
    FROM tidied
)
SELECT
    listing_code,
    title,
    lower(category) AS category,
    try_cast(replace(amount, ',', '') AS DECIMAL(12, 2)) AS final_price,
    CASE WHEN year(day) >= 1000 THEN day::DATE END AS listed_on,
    CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating
FROM parsed
