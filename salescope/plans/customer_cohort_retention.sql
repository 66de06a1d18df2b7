, act AS (SELECT DISTINCT customer_id, year_month FROM clean_sales),
coh AS (SELECT customer_id, min(year_month) AS cohort_month FROM act GROUP BY customer_id),
j AS (
    SELECT c.cohort_month, a.customer_id,
        (CAST(substr(a.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.year_month, 6, 2) AS INTEGER))
        - (CAST(substr(c.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INTEGER)) AS months_since
    FROM act a JOIN coh c USING (customer_id)
),
g AS (SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, count(DISTINCT customer_id) AS active_customers FROM j GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT g.cohort_month, g.months_since, g.active_customers, s.cohort_size,
    CAST((2 * g.active_customers * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 100 AS retention_pct
FROM g JOIN s USING (cohort_month) ORDER BY 1, 2
