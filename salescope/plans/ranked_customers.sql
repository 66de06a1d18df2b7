, g AS (
    SELECT customer_id, customer_name, customer_segment, sum(CAST(revenue AS DECIMAL(18,2))) AS rev,
        sum(CAST(profit AS DECIMAL(18,2))) AS profit, count(DISTINCT transaction_id) AS orders
    FROM clean_sales GROUP BY customer_id, customer_name, customer_segment
)
SELECT customer_id, customer_name, customer_segment, CAST(rev AS DOUBLE) AS revenue, CAST(profit AS DOUBLE) AS profit, orders,
    CAST((2 * CAST(round(rev * 100) AS HUGEINT) + orders) // (2 * orders) AS DOUBLE) / 100 AS average_order_value,
    CAST(row_number() OVER (ORDER BY rev DESC, customer_id, customer_name, customer_segment) AS INTEGER) AS rank
FROM g ORDER BY rank LIMIT 20
