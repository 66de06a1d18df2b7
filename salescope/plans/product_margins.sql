, g AS (
    SELECT product_id, product_name, category, sum(CAST(revenue AS DECIMAL(18,2))) AS rev,
        sum(CAST(profit AS DECIMAL(18,2))) AS profit, count(DISTINCT transaction_id) AS orders,
        CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM clean_sales GROUP BY product_id, product_name, category
), r AS (
    SELECT *, CAST(row_number() OVER (ORDER BY rev DESC, product_name ASC NULLS FIRST, product_id ASC NULLS FIRST, category ASC NULLS FIRST) AS INTEGER) AS rank,
        CAST(round(rev * 100) AS HUGEINT) AS rc, CAST(round(profit * 100) AS HUGEINT) AS pc
    FROM g
)
SELECT product_id, product_name, category, CAST(rev AS DOUBLE) AS revenue, CAST(profit AS DOUBLE) AS profit, orders, units_sold, rank,
    CASE WHEN rc = 0 THEN NULL ELSE CAST(sign(pc) * ((2 * abs(pc) * 1000 + rc) // (2 * rc)) AS DOUBLE) / 10 END AS profit_margin
FROM r WHERE rank <= 50 ORDER BY rank
