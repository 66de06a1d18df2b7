SELECT transaction_id, count(*) AS copies,
    count(DISTINCT (order_date, customer_id, customer_name, customer_segment, product_id, product_name, category,
        sub_category, region, state, city, sales_channel, quantity, unit_price, discount, revenue, cost, profit,
        payment_method, order_status)) AS versions,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
