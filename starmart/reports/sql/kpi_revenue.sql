-- Total revenue.
SELECT sum(total_sales)::BIGINT AS revenue
FROM sales_raw
