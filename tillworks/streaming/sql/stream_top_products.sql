SELECT (row_number() OVER (ORDER BY units_sold DESC NULLS LAST, product_name NULLS FIRST))::INTEGER AS sales_rank, *
FROM {{top_products}}
