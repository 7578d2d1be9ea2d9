-- One fact row per sale, with keys by first appearance.
WITH firsts AS (
    SELECT *,
           min(row_id) OVER (PARTITION BY region) AS first_region,
           min(row_id) OVER (PARTITION BY region, state, city) AS first_city,
           min(row_id) OVER (PARTITION BY product) AS first_product,
           min(row_id) OVER (PARTITION BY sales_method) AS first_sales_method
    FROM sales_raw
)
SELECT row_number() OVER (ORDER BY row_id) AS transaction_id, retailer_id, invoice_date,
       dense_rank() OVER (ORDER BY first_city)::INTEGER AS city_id,
       dense_rank() OVER (ORDER BY first_product)::INTEGER AS product_id,
       units_sold, total_sales, operating_proft AS operating_profit, operating_margin,
       dense_rank() OVER (ORDER BY first_sales_method)::INTEGER AS sales_method_id,
       dense_rank() OVER (ORDER BY first_region)::INTEGER AS region_id
FROM firsts
