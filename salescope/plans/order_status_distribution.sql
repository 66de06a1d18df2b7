, g AS (
    SELECT order_status, count(*) AS transactions, sum(CAST(revenue AS DECIMAL(18,2))) AS rev,
        sum(CAST(profit AS DECIMAL(18,2))) AS profit
    FROM clean_sales GROUP BY order_status
), t AS (SELECT sum(transactions) AS total FROM g)
SELECT order_status, transactions, CAST(rev AS DOUBLE) AS revenue, CAST(profit AS DOUBLE) AS profit,
    CAST((2 * transactions * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM g, t ORDER BY transactions DESC, order_status
