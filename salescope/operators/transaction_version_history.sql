WITH copies AS (
  SELECT * FROM raw_transactions WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id, ingested_at ORDER BY order_date NULLS LAST, customer_id NULLS LAST, customer_name NULLS LAST, customer_segment NULLS LAST,
    product_id NULLS LAST, product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST, region NULLS LAST, state NULLS LAST, city NULLS LAST, sales_channel NULLS LAST,
    quantity NULLS LAST, unit_price NULLS LAST, discount NULLS LAST, revenue NULLS LAST, cost NULLS LAST, profit NULLS LAST, payment_method NULLS LAST, order_status NULLS LAST) = 1
), told AS (
  SELECT *, {'transaction_id': transaction_id, 'order_date': order_date, 'customer_id': customer_id, 'customer_name': customer_name, 'customer_segment': customer_segment,
    'product_id': product_id, 'product_name': product_name, 'category': category, 'sub_category': sub_category, 'region': region, 'state': state, 'city': city,
    'sales_channel': sales_channel, 'quantity': quantity::VARCHAR, 'unit_price': unit_price::VARCHAR, 'discount': discount::VARCHAR, 'revenue': revenue::VARCHAR,
    'cost': cost::VARCHAR, 'profit': profit::VARCHAR, 'payment_method': payment_method, 'order_status': order_status} AS v
  FROM copies
), listed AS (
  SELECT *, map_values(json_transform(to_json(v), '"MAP(VARCHAR, VARCHAR)"')) AS here, map_keys(json_transform(to_json(v), '"MAP(VARCHAR, VARCHAR)"')) AS names FROM told
), compared AS (
  SELECT *, lag(here) OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS past FROM listed
), opened AS (
  SELECT *, CASE WHEN past IS NULL THEN [] ELSE list_filter(names, lambda n, i: here[i] IS DISTINCT FROM past[i]) END AS changed FROM compared
), kept AS (SELECT * FROM opened WHERE past IS NULL OR len(changed) > 0)
SELECT transaction_id, order_date, customer_id, customer_name, customer_segment, product_id, product_name, category, sub_category, region, state, city, sales_channel,
  quantity, unit_price, discount, revenue, cost, profit, payment_method, order_status,
  row_number() OVER w AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to, changed AS changed_columns
FROM kept WINDOW w AS (PARTITION BY transaction_id ORDER BY ingested_at)
