WITH d AS (
    SELECT CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS od, ingested_at
    FROM raw_transactions WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), l AS (
    SELECT strftime(od, '%Y-%m') AS order_month,
        date_diff('day', od, CAST(timezone('UTC', ingested_at) AS DATE)) AS lag
    FROM d WHERE od IS NOT NULL
)
SELECT order_month,
    CASE WHEN lag <= 1 THEN '0-1 days' WHEN lag <= 7 THEN '2-7 days' WHEN lag <= 30 THEN '8-30 days' ELSE '31+ days' END AS lag_band,
    count(*) AS rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1, 2
