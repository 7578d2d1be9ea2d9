-- Lags between invoice and load per load month.
WITH lags AS (
    SELECT date_trunc('month', loaded_at)::DATE AS load_month, total_sales,
           (loaded_at::DATE - invoice_date)::INTEGER AS lag
    FROM sales_raw
), months AS (
    SELECT load_month, count(*) AS n_rows, count(*) - count(lag) AS n_undated,
           count(*) FILTER (lag < 0) AS n_future, count(*) FILTER (lag > 3) AS n_late,
           coalesce(sum(total_sales) FILTER (lag > 3), 0)::BIGINT AS late_revenue,
           list(lag ORDER BY lag) FILTER (lag >= 0) AS sorted
    FROM lags
    GROUP BY load_month
)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS median_lag,
       sorted[(99 * len(sorted) + 99) // 100] AS p99_lag, sorted[-1] AS max_lag
FROM months
