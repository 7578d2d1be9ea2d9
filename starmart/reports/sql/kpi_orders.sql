-- The number of orders.
SELECT count(*) AS n_orders
FROM sales_raw
