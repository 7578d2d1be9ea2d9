-- Sales whose number of copies differs between raw and the newest version.
WITH newest AS (
    SELECT *
    FROM sales_resent
    QUALIFY version_no = max(version_no) OVER (PARTITION BY src_file)
), sides AS (
    SELECT * FROM newest
    UNION ALL BY NAME
    SELECT * FROM sales_raw WHERE src_file IN (SELECT src_file FROM sales_resent)
)
SELECT src_file, min(row_id) AS first_row_id, min(line_id) AS first_line_id,
       count(row_id) AS n_before, count(line_id) AS n_after,
       (n_after - n_before) * total_sales AS revenue_change
FROM sides
GROUP BY src_file, retailer, retailer_id, invoice_date, region, state, city, product,
       price_per_unit, units_sold, total_sales, operating_proft, operating_margin, sales_method
HAVING n_before != n_after
