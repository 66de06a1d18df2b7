, g AS (
    SELECT year_month, product_id, product_name, category, sum(CAST(revenue AS DECIMAL(18,2))) AS rev,
        CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM clean_sales GROUP BY year_month, product_id, product_name, category
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year_month ORDER BY rev DESC, product_name ASC NULLS FIRST,
        product_id ASC NULLS FIRST, category ASC NULLS FIRST) AS INTEGER) AS rank
    FROM g
)
SELECT year_month, rank, product_id, product_name, category, CAST(rev AS DOUBLE) AS revenue, units_sold
FROM r WHERE rank <= 5 ORDER BY year_month, rank
