-- Sales methods numbered by first appearance.
SELECT sales_method AS method_name,
       row_number() OVER (ORDER BY min(row_id))::INTEGER AS sales_method_id
FROM sales_raw
GROUP BY sales_method
