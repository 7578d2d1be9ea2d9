-- The raw columns that the fact table copies.
SELECT row_id, retailer_id, invoice_date, units_sold, total_sales, operating_proft, operating_margin
FROM sales_raw
