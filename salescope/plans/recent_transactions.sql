SELECT transaction_id, order_date, region, category, product_name, customer_name, quantity, revenue, profit
FROM clean_sales
ORDER BY order_date DESC, revenue DESC, transaction_id ASC NULLS FIRST, region ASC NULLS FIRST, category ASC NULLS FIRST,
    product_name ASC NULLS FIRST, customer_name ASC NULLS FIRST, quantity ASC NULLS FIRST, profit ASC NULLS FIRST
LIMIT 12
