-- Distinct incoming sales per month and region.
SELECT date_trunc('month', invoice_date)::DATE AS month_start, region, count(*) AS n_orders,
       sum(total_sales)::BIGINT AS revenue, avg(units_sold) AS avg_units_sold
FROM (SELECT DISTINCT * FROM sales_incoming)
GROUP BY ALL
