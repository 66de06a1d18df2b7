, pc AS (
    SELECT category, sum(CAST(revenue AS DECIMAL(18,2))) AS rev, sum(CAST(profit AS DECIMAL(18,2))) AS profit,
        sum(quantity) AS units
    FROM clean_sales GROUP BY category
)
SELECT CAST(coalesce((SELECT sum(rev) FROM pc), 0) AS DOUBLE) AS total_product_revenue,
    CAST(coalesce((SELECT sum(profit) FROM pc), 0) AS DOUBLE) AS total_product_profit,
    CAST(coalesce((SELECT sum(units) FROM pc), 0) AS BIGINT) AS units_sold,
    (SELECT count(DISTINCT product_id) FROM clean_sales) AS number_products,
    coalesce((SELECT category FROM pc ORDER BY rev DESC, category ASC LIMIT 1), '—') AS best_performing_category
