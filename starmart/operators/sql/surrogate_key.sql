-- Pairs of retailer id and name, numbered by first appearance.
SELECT retailer_id, retailer, row_number() OVER (ORDER BY min(row_id))::INTEGER AS retailer_key
FROM sales_raw
GROUP BY retailer_id, retailer
