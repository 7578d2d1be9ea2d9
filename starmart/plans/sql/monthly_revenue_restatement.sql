-- Orders and revenue per month before and after the corrections.
WITH winners AS (
    SELECT *
    FROM sale_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT * FROM winners WHERE change_type = 'upsert'
    UNION ALL BY NAME
    SELECT * FROM sales_raw WHERE row_id NOT IN (SELECT row_id FROM winners)
), sides AS (
    SELECT invoice_date, total_sales, false AS is_after FROM sales_raw
    UNION ALL
    SELECT invoice_date, total_sales, true FROM corrected
)
SELECT date_trunc('month', invoice_date)::DATE AS month_start,
       count(*) FILTER (NOT is_after) AS orders_before,
       count(*) FILTER (is_after) AS orders_after,
       coalesce(sum(total_sales) FILTER (NOT is_after), 0)::BIGINT AS revenue_before,
       coalesce(sum(total_sales) FILTER (is_after), 0)::BIGINT AS revenue_after,
       revenue_after - revenue_before AS revenue_change
FROM sides
GROUP BY month_start
