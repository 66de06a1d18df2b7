SELECT year, month, year_month, CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    count(DISTINCT transaction_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM clean_sales
WHERE order_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
  AND lower(region) IN ('north', 'west') AND lower(category) IN ('electronics', 'furniture')
GROUP BY year, month, year_month ORDER BY year, month
