, g AS (
    SELECT year, month, year_month, sum(CAST(profit AS DECIMAL(18,2))) AS profit,
        CAST(round(sum(CAST(profit_margin AS DECIMAL(18,2))) * 100) AS HUGEINT) AS mh, count(*) AS n
    FROM clean_sales GROUP BY year, month, year_month
)
SELECT year, month, year_month, CAST(profit AS DOUBLE) AS profit,
    CAST(sign(mh) * ((2 * abs(mh) + n) // (2 * n)) AS DOUBLE) / 100 AS average_profit_margin
FROM g ORDER BY year, month
