-- Deliveries and distinct sales in sliding seven-day windows.
WITH windows AS (
    SELECT *, loaded_at::DATE - unnest(range(7))::INTEGER AS window_start,
           retailer IS NULL OR retailer_id IS NULL OR invoice_date IS NULL OR region IS NULL
               OR state IS NULL OR city IS NULL OR product IS NULL OR price_per_unit IS NULL
               OR units_sold IS NULL OR total_sales IS NULL OR operating_proft IS NULL
               OR operating_margin IS NULL OR sales_method IS NULL AS is_incomplete
    FROM sales_incoming
)
SELECT window_start, count(*) AS n_delivered, count(DISTINCT row_id) AS n_sales,
       count(DISTINCT row_id) FILTER (loaded_at::DATE - invoice_date > 3) AS n_late,
       count(DISTINCT row_id) FILTER (is_incomplete) AS n_incomplete,
       count(DISTINCT src_file) AS n_files
FROM windows
GROUP BY window_start
