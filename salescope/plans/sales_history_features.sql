SELECT transaction_id, customer_id, product_id, order_date, order_status = 'Returned' AS returned,
    count(*) OVER c AS customer_sales, count(*) FILTER (order_status = 'Returned') OVER c AS customer_returns,
    count(*) OVER p AS product_sales, count(*) FILTER (order_status = 'Returned') OVER p AS product_returns,
    date_diff('day', CAST(max(order_date) OVER c AS DATE), order_date) AS days_since_last
FROM clean_sales
WINDOW c AS (PARTITION BY customer_id ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    p AS (PARTITION BY product_id ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
