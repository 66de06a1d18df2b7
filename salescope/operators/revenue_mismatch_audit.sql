-- Uses the financed step of the clean sales CTE, which still carries the delivered revenue.
SELECT transaction_id, order_date, source_revenue, CAST(revenue_d AS DOUBLE) AS revenue,
    CAST(round(TRY_CAST(source_revenue AS DECIMAL(30,8)) - revenue_d, 2) AS DOUBLE) AS difference,
    revenue_is_valid
FROM financed WHERE revenue_is_valid IS NULL OR NOT revenue_is_valid
