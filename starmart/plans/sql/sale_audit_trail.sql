-- Every version of every sale with the time during which it held.
WITH versions AS (
    SELECT row_id, NULL::BIGINT AS change_id, loaded_at AS valid_from, false AS is_deleted,
           invoice_date, units_sold, total_sales
    FROM sales_raw
    UNION ALL
    SELECT DISTINCT row_id, change_id, changed_at, change_type = 'delete',
           invoice_date, units_sold, total_sales
    FROM sale_corrections
    WHERE change_type IN ('upsert', 'delete')
)
SELECT row_id, (row_number() OVER history)::INTEGER AS version_no, change_id, valid_from,
       lead(valid_from) OVER history AS valid_to, is_deleted,
       if(is_deleted, NULL, invoice_date) AS invoice_date,
       if(is_deleted, NULL, units_sold) AS units_sold,
       if(is_deleted, NULL, total_sales) AS total_sales
FROM versions
WINDOW history AS (PARTITION BY row_id ORDER BY change_id IS NOT NULL, valid_from, change_id)
