, b AS (
    SELECT *, CAST(discount AS DECIMAL(7,6)) AS d,
        CASE WHEN CAST(discount AS DECIMAL(7,6)) = 0 THEN 'No discount'
             WHEN CAST(discount AS DECIMAL(7,6)) <= 0.05 THEN '1-5%'
             WHEN CAST(discount AS DECIMAL(7,6)) <= 0.10 THEN '6-10%'
             WHEN CAST(discount AS DECIMAL(7,6)) <= 0.15 THEN '11-15%'
             ELSE '16%+' END AS discount_band
    FROM clean_sales
), g AS (
    SELECT discount_band, count(*) AS transactions, CAST(round(sum(d) * 1000000) AS HUGEINT) AS dm,
        sum(CAST(discount_amount AS DECIMAL(18,2))) AS da, sum(CAST(revenue AS DECIMAL(18,2))) AS rev,
        sum(CAST(profit AS DECIMAL(18,2))) AS profit
    FROM b GROUP BY discount_band
)
SELECT discount_band, transactions,
    CAST((2 * dm + transactions * 10000) // (2 * transactions * 10000) AS DOUBLE) / 100 AS average_discount,
    CAST(da AS DOUBLE) AS discount_amount, CAST(rev AS DOUBLE) AS revenue, CAST(profit AS DOUBLE) AS profit
FROM g ORDER BY discount_amount DESC, discount_band
