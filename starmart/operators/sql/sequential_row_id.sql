-- Raw rows numbered in source order.
SELECT row_id, src_file, row_number() OVER (ORDER BY row_id) AS transaction_id
FROM sales_raw
