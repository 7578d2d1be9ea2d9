-- The method with the most orders.
SELECT sales_method AS method_name, count(*) AS n_orders
FROM sales_raw
GROUP BY sales_method
ORDER BY n_orders DESC, method_name NULLS LAST
LIMIT 1
