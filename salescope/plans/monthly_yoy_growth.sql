, g AS (
    SELECT year, month, year_month, CAST(round(sum(CAST(revenue AS DECIMAL(18,2))) * 100) AS HUGEINT) AS rc
    FROM clean_sales GROUP BY year, month, year_month
)
SELECT m.year_month, CAST(m.rc AS DOUBLE) / 100 AS revenue, CAST(p.rc AS DOUBLE) / 100 AS prior_year_revenue,
    CASE WHEN p.rc IS NULL OR p.rc = 0 THEN NULL
         ELSE CAST(sign(m.rc - p.rc) * ((2 * abs(m.rc - p.rc) * 10000 + p.rc) // (2 * p.rc)) AS DOUBLE) / 100 END AS growth_pct
FROM g m LEFT JOIN g p ON p.year = m.year - 1 AND p.month = m.month
ORDER BY m.year_month
