-- Distinct pairs of id and name.
SELECT DISTINCT retailer_id, retailer AS retailer_name
FROM sales_raw
