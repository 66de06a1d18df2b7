, b AS (
    SELECT *,
        CASE WHEN CAST(discount AS DECIMAL(7,6)) = 0 THEN 'No discount'
             WHEN CAST(discount AS DECIMAL(7,6)) <= 0.05 THEN '1-5%'
             WHEN CAST(discount AS DECIMAL(7,6)) <= 0.10 THEN '6-10%'
             WHEN CAST(discount AS DECIMAL(7,6)) <= 0.15 THEN '11-15%'
             ELSE '16%+' END AS discount_band
    FROM clean_sales
)
SELECT customer_segment, discount_band, count(*) AS transactions,
    CAST(sum(CAST(discount_amount AS DECIMAL(18,2))) AS DOUBLE) AS discount_amount,
    CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(sum(CAST(profit AS DECIMAL(18,2))) AS DOUBLE) AS profit
FROM b GROUP BY customer_segment, discount_band ORDER BY customer_segment, discount_band
