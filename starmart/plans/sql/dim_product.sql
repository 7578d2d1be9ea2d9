-- Products numbered by first appearance, with their first price.
SELECT product AS product_name, first(price_per_unit ORDER BY row_id) AS price_per_unit,
       row_number() OVER (ORDER BY min(row_id))::INTEGER AS product_id
FROM sales_raw
GROUP BY product
