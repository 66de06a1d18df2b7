, bought AS (SELECT DISTINCT customer_id, product_id FROM clean_sales)
, buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
, pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, customers_both, a.n AS customers_a, b.n AS customers_b,
    CAST(customers_both AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
