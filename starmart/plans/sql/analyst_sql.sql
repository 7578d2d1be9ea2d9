-- The example analyst's question, answered from the raw table.
SELECT region AS region_name, state AS state_name, sales_method AS method_name,
       year(invoice_date)::INTEGER AS year, count(*) AS n_orders,
       sum(total_sales)::BIGINT AS revenue, sum(operating_proft)::BIGINT AS profit
FROM sales_raw
GROUP BY ALL
