-- The raw sales after the winning edit of each row.
WITH winners AS (
    SELECT *
    FROM sale_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT * FROM winners WHERE change_type = 'upsert'
    UNION ALL BY NAME
    SELECT * FROM sales_raw WHERE row_id NOT IN (SELECT row_id FROM winners)
)
SELECT row_id, change_id, retailer, retailer_id, invoice_date, region, state, city, product,
       price_per_unit, units_sold, total_sales, operating_proft, operating_margin, sales_method
FROM corrected
