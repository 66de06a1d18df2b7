-- Performance per sales_channel from exact decimal sums; ratios rounded half-up with integer division.
, g AS (
    SELECT sales_channel,
        sum(CAST(revenue AS DECIMAL(18,2))) AS rev,
        sum(CAST(cost AS DECIMAL(18,2))) AS cost,
        sum(CAST(profit AS DECIMAL(18,2))) AS profit,
        count(DISTINCT transaction_id) AS orders,
        count(DISTINCT customer_id) AS customers,
        CAST(sum(quantity) AS BIGINT) AS units_sold,
        CAST(round(sum(CAST(profit_margin AS DECIMAL(18,2))) * 100) AS HUGEINT) AS margin_h,
        count(*) AS n
    FROM clean_sales GROUP BY sales_channel
)
SELECT sales_channel, CAST(rev AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost, CAST(profit AS DOUBLE) AS profit,
    orders, customers, units_sold,
    CAST(sign(margin_h) * ((2 * abs(margin_h) + n) // (2 * n)) AS DOUBLE) / 100 AS average_profit_margin,
    CAST((2 * CAST(round(rev * 100) AS HUGEINT) + orders) // (2 * orders) AS DOUBLE) / 100 AS average_order_value,
    CASE WHEN rev = 0 THEN NULL ELSE
        CAST(sign(profit) * ((2 * abs(CAST(round(profit * 100) AS HUGEINT)) * 10000 + CAST(round(rev * 100) AS HUGEINT))
             // (2 * CAST(round(rev * 100) AS HUGEINT))) AS DOUBLE) / 100 END AS profit_margin
FROM g ORDER BY revenue DESC, sales_channel ASC NULLS FIRST
