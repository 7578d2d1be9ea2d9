-- The first copy of every sale.
SELECT row_id, src_file, retailer, retailer_id, invoice_date, region, state, city, product,
       price_per_unit, units_sold, total_sales, operating_proft, operating_margin, sales_method,
       promo_code, count(*) OVER copies AS n_copies, count(DISTINCT src_file) OVER copies AS n_files
FROM sales_raw
WINDOW copies AS (PARTITION BY retailer, retailer_id, invoice_date, region, state, city, product,
       price_per_unit, units_sold, total_sales, operating_proft, operating_margin, sales_method)
QUALIFY row_id = min(row_id) OVER copies
