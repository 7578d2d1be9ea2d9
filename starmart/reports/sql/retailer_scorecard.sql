-- Figures per retailer id.
WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY retailer_id, sales_method) AS method_orders
    FROM sales_raw
)
SELECT retailer_id, arg_max(retailer, row_id) FILTER (retailer IS NOT NULL) AS retailer_name,
       count(*) AS n_orders, count(DISTINCT product) AS n_products,
       sum(total_sales)::BIGINT AS revenue,
       sum(operating_proft) FILTER (total_sales IS NOT NULL)
           / nullif(sum(total_sales) FILTER (operating_proft IS NOT NULL), 0) AS margin,
       first(sales_method ORDER BY method_orders DESC, sales_method NULLS LAST) AS best_method
FROM sales
GROUP BY retailer_id
