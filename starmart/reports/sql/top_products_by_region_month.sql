-- The five best products of each region and month.
SELECT region, month_start,
       row_number() OVER (PARTITION BY region, month_start
           ORDER BY sum(total_sales) DESC NULLS LAST, product NULLS LAST)::INTEGER AS place,
       product AS product_name, sum(total_sales)::BIGINT AS revenue, count(*) AS n_orders
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM sales_raw)
GROUP BY region, month_start, product
QUALIFY place <= 5
