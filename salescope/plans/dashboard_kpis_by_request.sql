-- Every request against every clean row: the plain statement of what each request returns.
, req AS (
    SELECT request_id, start_date, end_date,
        list_transform(list_filter(coalesce(regions, []), lambda v: v IS NOT NULL AND v <> ''), lambda v: lower(trim(v, E' \t\n\r\x0B\x0C'))) AS kr,
        list_transform(list_filter(coalesce(categories, []), lambda v: v IS NOT NULL AND v <> ''), lambda v: lower(trim(v, E' \t\n\r\x0B\x0C'))) AS kc,
        list_transform(list_filter(coalesce(customer_segments, []), lambda v: v IS NOT NULL AND v <> ''), lambda v: lower(trim(v, E' \t\n\r\x0B\x0C'))) AS ks,
        list_transform(list_filter(coalesce(sales_channels, []), lambda v: v IS NOT NULL AND v <> ''), lambda v: lower(trim(v, E' \t\n\r\x0B\x0C'))) AS kch
    FROM dashboard_requests
), t AS (
    SELECT r.request_id,
        coalesce(sum(CAST(s.revenue AS DECIMAL(18,2))), 0) AS rev, coalesce(sum(CAST(s.profit AS DECIMAL(18,2))), 0) AS profit,
        count(DISTINCT s.transaction_id) AS orders, count(s.transaction_id) AS n,
        coalesce(CAST(sum(s.quantity) AS BIGINT), 0) AS units
    FROM req r LEFT JOIN clean_sales s
      ON (r.start_date IS NULL OR s.order_date >= r.start_date) AND (r.end_date IS NULL OR s.order_date <= r.end_date)
     AND (len(r.kr) = 0 OR list_contains(r.kr, lower(s.region))) AND (len(r.kc) = 0 OR list_contains(r.kc, lower(s.category)))
     AND (len(r.ks) = 0 OR list_contains(r.ks, lower(s.customer_segment)))
     AND (len(r.kch) = 0 OR list_contains(r.kch, lower(s.sales_channel)))
    GROUP BY r.request_id
), c AS (SELECT *, CAST(round(rev * 100) AS HUGEINT) AS rc, CAST(round(profit * 100) AS HUGEINT) AS pc FROM t)
SELECT request_id, CAST(rev AS DOUBLE) AS revenue, CAST(profit AS DOUBLE) AS profit, orders, units AS units_sold,
    CASE WHEN rc = 0 THEN 0.0 ELSE CAST(sign(pc) * ((2 * abs(pc) * 10000 + rc) // (2 * rc)) AS DOUBLE) / 100 END AS profit_margin,
    CASE WHEN n = 0 THEN 0.0 ELSE CAST(sign(rc) * ((2 * abs(rc) + n) // (2 * n)) AS DOUBLE) / 100 END AS average_order_value
FROM c ORDER BY request_id
