-- Per-customer revenue and orders; each revenue per order rounded to micro-units first.
, pc AS (
    SELECT customer_id, CAST(round(sum(CAST(revenue AS DECIMAL(18,2))) * 100) AS HUGEINT) AS rc,
        count(DISTINCT transaction_id) AS orders
    FROM clean_sales GROUP BY customer_id
), v AS (SELECT *, (2 * rc * 10000 + orders) // (2 * orders) AS aov_micro FROM pc),
a AS (SELECT count(*) AS n, sum(rc) AS rc, sum(aov_micro) AS am, count(*) FILTER (WHERE orders > 1) AS ret FROM v)
SELECT n AS total_customers,
    CASE WHEN n = 0 THEN 0.0 ELSE CAST((2 * rc + n) // (2 * n) AS DOUBLE) / 100 END AS average_revenue_per_customer,
    CASE WHEN n = 0 THEN 0.0 ELSE CAST((2 * am + n * 10000) // (2 * n * 10000) AS DOUBLE) / 100 END AS average_order_value,
    CASE WHEN n = 0 THEN 0.0 ELSE CAST((2 * ret * 10000 + n) // (2 * n) AS DOUBLE) / 100 END AS returning_customer_rate
FROM a
