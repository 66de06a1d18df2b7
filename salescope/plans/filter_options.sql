SELECT
    coalesce(array_agg(DISTINCT region ORDER BY region) FILTER (WHERE region IS NOT NULL), []) AS regions,
    coalesce(array_agg(DISTINCT category ORDER BY category) FILTER (WHERE category IS NOT NULL), []) AS categories,
    coalesce(array_agg(DISTINCT customer_segment ORDER BY customer_segment) FILTER (WHERE customer_segment IS NOT NULL), []) AS customer_segments,
    coalesce(array_agg(DISTINCT sales_channel ORDER BY sales_channel) FILTER (WHERE sales_channel IS NOT NULL), []) AS sales_channels,
    min(order_date) AS min_date, max(order_date) AS max_date
FROM clean_sales
