-- Least-squares line per category from exact sums; forecast = exact fraction rounded half-up to cents.
, m AS (
    SELECT category, year_month, CAST(round(sum(CAST(revenue AS DECIMAL(18,2))) * 100) AS HUGEINT) AS yc,
        CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1 AS idx
    FROM clean_sales GROUP BY category, year_month
), span AS (SELECT min(idx) AS first_idx, max(idx) AS last_idx FROM m),
f AS (
    SELECT category, count(*) AS n, sum(idx - first_idx) AS sx, sum(yc) AS sy, sum((idx - first_idx) * yc) AS sxy,
        sum((idx - first_idx) * (idx - first_idx)) AS sxx, any_value(first_idx) AS first_idx, any_value(last_idx) AS last_idx
    FROM m, span GROUP BY category
), steps AS (
    SELECT f.*, s.step, CAST(last_idx - first_idx + s.step AS HUGEINT) AS x, last_idx + s.step AS target
    FROM f, (SELECT unnest([1, 2, 3]) AS step) s
), q AS (
    SELECT *, CAST(n AS HUGEINT) * sxx - CAST(sx AS HUGEINT) * sx AS den,
        CAST(sy AS HUGEINT) * sxx - CAST(sx AS HUGEINT) * sxy + x * (CAST(n AS HUGEINT) * sxy - CAST(sx AS HUGEINT) * sy) AS num
    FROM steps
)
SELECT category, printf('%04d-%02d', target // 12, target % 12 + 1) AS year_month,
    CASE WHEN den = 0 THEN CAST((2 * sy + n) // (2 * n) AS DOUBLE) / 100
         ELSE CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DOUBLE) / 100 END AS forecast_revenue,
    CAST(n AS BIGINT) AS points
FROM q ORDER BY category, year_month
