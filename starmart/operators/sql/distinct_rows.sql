-- Each pair of retailer and product with its first row.
SELECT retailer_id, product, min(row_id) AS first_row_id
FROM sales_raw
GROUP BY retailer_id, product
