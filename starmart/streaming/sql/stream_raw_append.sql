-- The incoming sales that the raw table lacks.
SELECT DISTINCT row_id, src_file, retailer, retailer_id, invoice_date, region, state, city, product,
       price_per_unit, units_sold, total_sales, operating_proft, operating_margin, sales_method
FROM sales_incoming
WHERE row_id NOT IN (SELECT row_id FROM sales_raw)
