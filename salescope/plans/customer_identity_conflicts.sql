SELECT customer_id, count(DISTINCT customer_name) AS name_count, count(DISTINCT customer_segment) AS segment_count,
    count(*) AS transactions
FROM clean_sales GROUP BY customer_id
HAVING count(DISTINCT customer_name) > 1 OR count(DISTINCT customer_segment) > 1
