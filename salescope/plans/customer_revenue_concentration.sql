, g AS (SELECT customer_id, sum(CAST(revenue AS DECIMAL(18,2))) AS rev FROM clean_sales GROUP BY customer_id),
r AS (
    SELECT customer_id, rev,
        row_number() OVER (ORDER BY rev DESC, customer_id ASC NULLS FIRST) AS rank,
        sum(rev) OVER (ORDER BY rev DESC, customer_id ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(rev) OVER () AS total
    FROM g
), c AS (SELECT *, CAST(round(cum * 100) AS HUGEINT) AS cc, CAST(round(total * 100) AS HUGEINT) AS tc FROM r)
SELECT customer_id, CAST(rev AS DOUBLE) AS revenue, CAST(rank AS BIGINT) AS rank,
    CASE WHEN tc = 0 THEN NULL ELSE CAST((2 * cc * 10000 + tc) // (2 * tc) AS DOUBLE) / 100 END AS cumulative_share
FROM c ORDER BY rank
