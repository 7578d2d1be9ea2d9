-- The facts of new sales, which count after all old ones.
WITH grown AS (
    SELECT * EXCLUDE (promo_code), false AS is_new FROM sales_raw
    UNION ALL
    SELECT DISTINCT *, true FROM sales_incoming WHERE row_id NOT IN (SELECT row_id FROM sales_raw)
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY is_new, row_id) AS position
    FROM grown
), firsts AS (
    SELECT *,
           min(position) OVER (PARTITION BY region) AS first_region,
           min(position) OVER (PARTITION BY region, state, city) AS first_city,
           min(position) OVER (PARTITION BY product) AS first_product,
           min(position) OVER (PARTITION BY sales_method) AS first_sales_method
    FROM ordered
)
SELECT row_number() OVER (ORDER BY position) AS transaction_id, retailer_id, invoice_date,
       dense_rank() OVER (ORDER BY first_city)::INTEGER AS city_id,
       dense_rank() OVER (ORDER BY first_product)::INTEGER AS product_id,
       units_sold, total_sales, operating_proft AS operating_profit, operating_margin,
       dense_rank() OVER (ORDER BY first_sales_method)::INTEGER AS sales_method_id,
       dense_rank() OVER (ORDER BY first_region)::INTEGER AS region_id
FROM firsts
QUALIFY is_new
