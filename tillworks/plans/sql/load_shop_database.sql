WITH stored AS (SELECT '' AS claim WHERE false)
FROM {{batches_one_by_one}}
