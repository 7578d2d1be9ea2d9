-- Each retailer's daily revenue and its trailing 28 days.
SELECT DISTINCT retailer_id, invoice_date,
       coalesce(sum(total_sales) OVER one_day, 0)::BIGINT AS day_revenue,
       count(*) OVER four_weeks AS orders_28d,
       coalesce(sum(total_sales) OVER four_weeks, 0)::BIGINT AS revenue_28d
FROM sales_raw
WHERE retailer_id IS NOT NULL AND invoice_date IS NOT NULL
WINDOW one_day AS (PARTITION BY retailer_id, invoice_date),
       four_weeks AS (PARTITION BY retailer_id ORDER BY invoice_date
                      RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
