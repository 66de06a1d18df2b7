, ids AS (
    SELECT count(*) AS raw_rows,
        count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS survivors
    FROM raw_transactions
), c AS (
    SELECT count(*) AS clean_rows,
        count(*) FILTER (WHERE NOT revenue_is_valid) AS mismatch,
        count(*) FILTER (WHERE revenue_is_valid IS NULL) AS unverified
    FROM clean_sales
)
SELECT raw_rows, raw_rows - survivors AS duplicate_rows, survivors - clean_rows AS rejected_rows, clean_rows,
    mismatch AS revenue_mismatch_rows, unverified AS revenue_unverified_rows
FROM ids, c
