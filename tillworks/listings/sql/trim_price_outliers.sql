WITH RECURSIVE passes (category, price, total, before) AS (
    SELECT category, initial_price, count(*) OVER (PARTITION BY category), NULL::BIGINT
    FROM listings
    WHERE isfinite(initial_price)
    UNION ALL
    SELECT category, price, total, kept
    FROM (
        SELECT *, count(*) OVER own AS kept, avg(price) OVER own AS mean, stddev_pop(price) OVER own AS deviation
        FROM passes
        WINDOW own AS (PARTITION BY category)
    )
    WHERE kept IS DISTINCT FROM before AND (deviation = 0 OR abs(price - mean) <= 3 * deviation * (1 + 1e-9))
), last_pass AS (
    FROM passes QUALIFY before = min(before) OVER (PARTITION BY category)
)
SELECT
    category,
    count(*) AS kept_count,
    total - count(*) AS discarded_count,
    avg(price) AS mean_price,
    min(price) AS lowest_price,
    max(price) AS highest_price
FROM last_pass
GROUP BY category, total
