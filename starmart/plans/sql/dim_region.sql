-- Regions numbered by first appearance.
SELECT region AS region_name, row_number() OVER (ORDER BY min(row_id))::INTEGER AS region_id
FROM sales_raw
GROUP BY region
