SELECT year, month, year_month, CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    count(DISTINCT transaction_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM clean_sales GROUP BY year, month, year_month ORDER BY year, month
