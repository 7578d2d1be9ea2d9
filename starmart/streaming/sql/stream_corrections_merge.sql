-- Each edited row with its winning edit and its values afterwards.
WITH winners AS (
    SELECT *
    FROM sale_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), edits AS (
    SELECT row_id, change_id, change_type = 'delete' AS is_deleted,
           row_id IN (SELECT row_id FROM sales_raw) AS was_in_raw
    FROM winners
)
SELECT edits.*, retailer, retailer_id, invoice_date, region, state, city, product,
       price_per_unit, units_sold, total_sales, operating_proft, operating_margin, sales_method
FROM edits
LEFT JOIN winners ON winners.row_id = edits.row_id AND change_type = 'upsert'
