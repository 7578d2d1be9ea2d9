-- The size of the raw table and of each processed table.
SELECT 'sales_raw' AS table_name, count(*) AS n_rows, 17 AS n_columns FROM sales_raw
UNION ALL
SELECT 'sales_transaction', count(*), 11 FROM sales_raw
UNION ALL
SELECT 'retailer', count(*), 2 FROM (SELECT DISTINCT retailer_id, retailer FROM sales_raw)
UNION ALL
SELECT 'region', count(*), 2 FROM (SELECT DISTINCT region FROM sales_raw)
UNION ALL
SELECT 'state', count(*), 3 FROM (SELECT DISTINCT region, state FROM sales_raw)
UNION ALL
SELECT 'city', count(*), 3 FROM (SELECT DISTINCT region, state, city FROM sales_raw)
UNION ALL
SELECT 'product', count(*), 3 FROM (SELECT DISTINCT product FROM sales_raw)
UNION ALL
SELECT 'sales_method', count(*), 2 FROM (SELECT DISTINCT sales_method FROM sales_raw)
