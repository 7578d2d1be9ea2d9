-- The dashboard's metrics and charts as one table.
WITH best AS (
    SELECT sales_method AS method_name, count(*) AS n_orders
    FROM sales_raw
    GROUP BY sales_method
    ORDER BY n_orders DESC, method_name NULLS LAST
    LIMIT 1
), dated AS (
    SELECT *, strftime(invoice_date, '%Y-%m') AS month
    FROM sales_raw
)
SELECT 'orders' AS tile, 1 AS place, NULL::VARCHAR AS label, count(*) AS total, NULL::DOUBLE AS mean
FROM sales_raw
UNION ALL
SELECT 'revenue', 1, NULL, sum(total_sales)::BIGINT, NULL FROM sales_raw
UNION ALL
SELECT 'avg_units_sold', 1, NULL, NULL, avg(units_sold) FROM sales_raw
UNION ALL
SELECT 'best_sales_method', 1, max(method_name), max(n_orders), NULL FROM best
UNION ALL
SELECT 'revenue_by_month', row_number() OVER (ORDER BY month NULLS LAST)::INTEGER,
       month, sum(total_sales)::BIGINT, NULL
FROM dated
GROUP BY month
UNION ALL
SELECT 'sales_by_region',
       row_number() OVER (ORDER BY sum(total_sales) DESC NULLS LAST, region NULLS LAST)::INTEGER,
       region, sum(total_sales)::BIGINT, NULL
FROM sales_raw
GROUP BY region
UNION ALL
SELECT 'top_products',
       row_number() OVER (ORDER BY sum(total_sales) DESC NULLS LAST, product NULLS LAST)::INTEGER
           AS place,
       product, sum(total_sales)::BIGINT, NULL
FROM sales_raw
GROUP BY product
QUALIFY place <= 5
