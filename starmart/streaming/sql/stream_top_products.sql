-- The five best products of each week among distinct incoming sales.
WITH sales AS (
    SELECT DISTINCT *, date_trunc('week', invoice_date)::DATE AS week_start
    FROM sales_incoming
    WHERE invoice_date IS NOT NULL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start
           ORDER BY sum(total_sales) DESC NULLS LAST, product NULLS LAST)::INTEGER AS place,
       product AS product_name, sum(total_sales)::BIGINT AS revenue
FROM sales
GROUP BY week_start, product
QUALIFY place <= 5
