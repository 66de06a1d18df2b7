-- Deduplicated records that fail a rule, as delivered, with the first failed rule group.
, std AS (
    SELECT s.*,
        nullif(trim(transaction_id, ' '), '') AS t_id,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS t_date,
        nullif(trim(customer_id, ' '), '') AS t_customer,
        nullif(trim(product_id, ' '), '') AS t_product,
        nullif(trim(category, ' '), '') AS t_category,
        nullif(trim(region, ' '), '') AS t_region,
        coalesce(discount, 0.0) AS t_discount,
        array_to_string(list_transform(string_split(lower(nullif(trim(customer_segment, ' '), '')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS t_segment,
        array_to_string(list_transform(string_split(lower(nullif(trim(sales_channel, ' '), '')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS t_channel,
        array_to_string(list_transform(string_split(lower(nullif(trim(order_status, ' '), '')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS t_status,
        CAST(round(CAST(quantity AS DECIMAL(38,0)) * TRY_CAST(unit_price AS DECIMAL(18,4))
            * (1 - TRY_CAST(coalesce(discount, 0.0) AS DECIMAL(7,6))), 2) AS DECIMAL(18,2)) AS t_revenue
    FROM survivors s
), classified AS (
    SELECT *,
        CASE WHEN t_id IS NULL OR t_date IS NULL OR t_customer IS NULL OR t_product IS NULL
                  OR t_category IS NULL OR t_region IS NULL THEN 'missing_field'
             WHEN NOT coalesce(quantity > 0 AND unit_price > 0 AND t_discount >= 0 AND t_discount <= 0.75
                  AND cost >= 0, false) THEN 'out_of_range'
             WHEN NOT coalesce(t_segment IN ('Consumer', 'Corporate', 'Small Business', 'Enterprise')
                  AND t_channel IN ('Online', 'Retail Store', 'Marketplace', 'Distributor')
                  AND t_status IN ('Completed', 'Returned', 'Cancelled'), false) THEN 'unknown_domain'
             WHEN NOT coalesce(TRY_CAST(cost AS DECIMAL(18,4)) <= 1.25 * t_revenue, false) THEN 'cost_ceiling'
        END AS reason
    FROM std
)
SELECT transaction_id, order_date, customer_id, customer_name, customer_segment, product_id, product_name, category,
    sub_category, region, state, city, sales_channel, quantity, unit_price, discount, revenue, cost, profit,
    payment_method, order_status, reason
FROM classified WHERE reason IS NOT NULL
