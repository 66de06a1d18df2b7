, g AS (
    SELECT product_id, product_name, category, sum(CAST(revenue AS DECIMAL(18,2))) AS rev,
        sum(CAST(profit AS DECIMAL(18,2))) AS profit, count(DISTINCT transaction_id) AS orders,
        CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM clean_sales GROUP BY product_id, product_name, category
)
SELECT product_id, product_name, category, CAST(rev AS DOUBLE) AS revenue, CAST(profit AS DOUBLE) AS profit, orders, units_sold,
    CAST(row_number() OVER (ORDER BY profit DESC, product_name ASC NULLS FIRST, product_id ASC NULLS FIRST, category ASC NULLS FIRST) AS INTEGER) AS rank
FROM g ORDER BY rank LIMIT 10
