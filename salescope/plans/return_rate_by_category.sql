, g AS (
    SELECT category, count(*) AS transactions, count(*) FILTER (WHERE order_status = 'Returned') AS returned,
        coalesce(sum(CAST(revenue AS DECIMAL(18,2))) FILTER (WHERE order_status = 'Returned'), 0) AS rr
    FROM clean_sales GROUP BY category
)
SELECT category, transactions, returned,
    CAST((2 * returned * 10000 + transactions) // (2 * transactions) AS DOUBLE) / 100 AS return_rate,
    CAST(rr AS DOUBLE) AS returned_revenue
FROM g ORDER BY return_rate DESC, category
