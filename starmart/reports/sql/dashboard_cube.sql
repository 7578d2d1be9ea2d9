-- The metrics for all 16 groupings.
SELECT grouping(month_start, region, product, sales_method)::INTEGER AS rolled_up,
       month_start, region, product, sales_method, count(*) AS n_orders,
       sum(total_sales)::BIGINT AS revenue, avg(units_sold) AS avg_units_sold
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM sales_raw)
GROUP BY CUBE (month_start, region, product, sales_method)
HAVING count(*) > 0
