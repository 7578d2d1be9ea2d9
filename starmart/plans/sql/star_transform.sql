-- The fact with its keys resolved, which gives back the raw labels.
WITH retailers AS (
    SELECT id, count(*) AS n_retailer_names
    FROM (SELECT DISTINCT retailer_id AS id, retailer FROM sales_raw)
    GROUP BY id
)
SELECT row_number() OVER (ORDER BY row_id) AS transaction_id, retailer_id, n_retailer_names,
       invoice_date, region AS region_name, state AS state_name, city AS city_name,
       product AS product_name,
       first_value(price_per_unit) OVER (PARTITION BY product ORDER BY row_id) AS first_price,
       sales_method AS method_name,
       units_sold, total_sales, operating_proft AS operating_profit, operating_margin
FROM sales_raw
JOIN retailers ON id IS NOT DISTINCT FROM retailer_id
