, sold AS (
    SELECT year * 12 + month AS m, year_month, category, product_id,
        CAST(round(sum(CAST(revenue AS DECIMAL(18,2))) * 100) AS HUGEINT) AS cents, CAST(sum(quantity) AS HUGEINT) AS units
    FROM clean_sales GROUP BY ALL
)
, months AS (
    SELECT DISTINCT a.m, a.year_month FROM sold a WHERE a.m - 12 IN (SELECT m FROM sold)
)
, products AS (
    SELECT coalesce(a.m, b.m + 12) AS m, coalesce(a.category, b.category) AS category, a.cents AS now, b.cents AS was,
        sign(a.units - b.units) * ((2 * b.cents * abs(a.units - b.units) + b.units) // (2 * b.units)) AS volume
    FROM sold a FULL JOIN sold b ON a.m = b.m + 12 AND a.category = b.category AND a.product_id = b.product_id
)
SELECT year_month, category, coalesce(sum(now), 0) / 100 AS revenue, coalesce(sum(was), 0) / 100 AS prior_revenue,
    coalesce(sum(volume), 0) / 100 AS volume_effect, coalesce(sum(now - was - volume), 0) / 100 AS price_effect,
    coalesce(sum(now) FILTER (was IS NULL), 0) / 100 AS new_products, -coalesce(sum(was) FILTER (now IS NULL), 0) / 100 AS dropped_products
FROM products JOIN months USING (m)
GROUP BY year_month, category
