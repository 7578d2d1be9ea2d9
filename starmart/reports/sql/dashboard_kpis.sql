-- The dashboard's four metrics.
WITH best AS (
    SELECT sales_method AS method_name, count(*) AS n_orders
    FROM sales_raw
    GROUP BY sales_method
    ORDER BY n_orders DESC, method_name NULLS LAST
    LIMIT 1
)
SELECT count(*) AS n_orders, sum(total_sales)::BIGINT AS revenue, avg(units_sold) AS avg_units_sold,
       (SELECT method_name FROM best) AS best_method,
       (SELECT best.n_orders FROM best) AS best_method_orders
FROM sales_raw
