SELECT year_month, region, category, customer_segment, sales_channel, count(*) AS transactions,
    CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(sum(CAST(cost AS DECIMAL(18,2))) AS DOUBLE) AS cost,
    CAST(sum(CAST(profit AS DECIMAL(18,2))) AS DOUBLE) AS profit,
    count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS customers,
    CAST(sum(quantity) AS BIGINT) AS units_sold
FROM clean_sales GROUP BY year_month, region, category, customer_segment, sales_channel
