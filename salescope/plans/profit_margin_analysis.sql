, g AS (
    SELECT category, CAST(round(sum(CAST(profit_margin AS DECIMAL(18,2))) * 100) AS HUGEINT) AS mh, count(*) AS n,
        min(profit_margin) AS mn, max(profit_margin) AS mx, sum(CAST(profit AS DECIMAL(18,2))) AS profit
    FROM clean_sales GROUP BY category
)
SELECT category, CAST(sign(mh) * ((2 * abs(mh) + n) // (2 * n)) AS DOUBLE) / 100 AS average_profit_margin,
    mn AS minimum_profit_margin, mx AS maximum_profit_margin, CAST(profit AS DOUBLE) AS profit
FROM g ORDER BY average_profit_margin DESC, category
