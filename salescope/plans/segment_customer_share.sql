, g AS (SELECT customer_segment, count(DISTINCT customer_id) AS customers FROM clean_sales GROUP BY customer_segment),
c AS (SELECT *, sum(customers) OVER () AS total FROM g)
SELECT customer_segment, customers,
    CASE WHEN total = 0 THEN NULL ELSE CAST((2 * customers * 10000 + total) // (2 * total) AS DOUBLE) / 100 END AS share
FROM c ORDER BY customers DESC, customer_segment ASC NULLS FIRST
