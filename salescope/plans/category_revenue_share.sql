, g AS (SELECT category, sum(CAST(revenue AS DECIMAL(18,2))) AS rev FROM clean_sales GROUP BY category),
c AS (SELECT *, CAST(round(rev * 100) AS HUGEINT) AS rc, CAST(round(sum(rev) OVER () * 100) AS HUGEINT) AS tc FROM g)
SELECT category, CAST(rev AS DOUBLE) AS revenue,
    CASE WHEN tc = 0 THEN NULL ELSE CAST((2 * rc * 10000 + tc) // (2 * tc) AS DOUBLE) / 100 END AS share
FROM c ORDER BY revenue DESC, category ASC NULLS FIRST
