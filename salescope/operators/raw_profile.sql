-- Source totals are exact decimal sums unless a value is NaN or infinite, which then decides the sum.
WITH d AS (
    SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS od
    FROM raw_transactions
)
SELECT count(*) AS records,
    CASE WHEN count(*) FILTER (WHERE isnan(revenue) OR isinf(revenue)) > 0 THEN sum(revenue)
         ELSE CAST(sum(TRY_CAST(revenue AS DECIMAL(30,8))) AS DOUBLE) END AS total_revenue,
    CASE WHEN count(*) FILTER (WHERE isnan(profit) OR isinf(profit)) > 0 THEN sum(profit)
         ELSE CAST(sum(TRY_CAST(profit AS DECIMAL(30,8))) AS DOUBLE) END AS total_profit,
    min(od) AS min_date, max(od) AS max_date
FROM d
