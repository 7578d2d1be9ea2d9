-- The facts, with their names, after new sales, then corrections, then resent files.
WITH appended AS (
    SELECT * FROM sales_raw
    UNION ALL BY NAME SELECT DISTINCT * FROM sales_incoming ANTI JOIN sales_raw USING (row_id)
), winners AS (
    SELECT * FROM sale_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT * FROM appended ANTI JOIN winners USING (row_id)
    UNION ALL BY NAME
    SELECT winners.*, src_file FROM winners LEFT JOIN appended USING (row_id)
    WHERE change_type = 'upsert'
), newest AS (
    SELECT * FROM sales_resent QUALIFY version_no = max(version_no) OVER (PARTITION BY src_file)
), placed AS (
    SELECT *, row_id AS place FROM corrected ANTI JOIN newest USING (src_file)
    UNION ALL BY NAME
    SELECT * FROM newest
    LEFT JOIN (SELECT src_file, min(row_id) AS place FROM appended GROUP BY src_file) USING (src_file)
)
SELECT row_number() OVER (ORDER BY place NULLS LAST, line_id) AS transaction_id, row_id, line_id,
       retailer_id, count(DISTINCT [retailer]) OVER (PARTITION BY retailer_id) AS n_retailer_names,
       invoice_date, region AS region_name, state AS state_name, city AS city_name,
       product AS product_name,
       first_value(price_per_unit) OVER (PARTITION BY product ORDER BY place NULLS LAST, line_id)
           AS first_price,
       sales_method AS method_name, units_sold, total_sales, operating_proft AS operating_profit,
       operating_margin
FROM placed
