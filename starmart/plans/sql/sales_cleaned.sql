-- The declared columns under their clean names.
SELECT row_id, retailer, retailer_id, invoice_date, region, state, city, product, price_per_unit,
       units_sold, total_sales, operating_proft AS operating_profit, operating_margin, sales_method
FROM sales_raw
