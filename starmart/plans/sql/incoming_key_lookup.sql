-- The keys that the dimensions of the raw table have for incoming sales.
WITH regions AS (
    SELECT region, row_number() OVER (ORDER BY min(row_id))::INTEGER AS region_id
    FROM sales_raw
    GROUP BY region
), states AS (
    SELECT region, state, row_number() OVER (ORDER BY min(row_id))::INTEGER AS state_id
    FROM sales_raw
    GROUP BY region, state
), cities AS (
    SELECT region, state, city, row_number() OVER (ORDER BY min(row_id))::INTEGER AS city_id
    FROM sales_raw
    GROUP BY region, state, city
), products AS (
    SELECT product, row_number() OVER (ORDER BY min(row_id))::INTEGER AS product_id
    FROM sales_raw
    GROUP BY product
), methods AS (
    SELECT sales_method, row_number() OVER (ORDER BY min(row_id))::INTEGER AS sales_method_id
    FROM sales_raw
    GROUP BY sales_method
)
SELECT row_id, region_id, state_id, city_id, product_id, sales_method_id,
       known IS NOT NULL AS retailer_known
FROM (SELECT DISTINCT * FROM sales_incoming) AS sale
LEFT JOIN regions ON regions.region IS NOT DISTINCT FROM sale.region
LEFT JOIN states ON states.region IS NOT DISTINCT FROM sale.region
    AND states.state IS NOT DISTINCT FROM sale.state
LEFT JOIN cities ON cities.region IS NOT DISTINCT FROM sale.region
    AND cities.state IS NOT DISTINCT FROM sale.state
    AND cities.city IS NOT DISTINCT FROM sale.city
LEFT JOIN products ON products.product IS NOT DISTINCT FROM sale.product
LEFT JOIN methods ON methods.sales_method IS NOT DISTINCT FROM sale.sales_method
LEFT JOIN (SELECT DISTINCT retailer_id, retailer, true AS known FROM sales_raw) AS retailers
    ON retailers.retailer_id IS NOT DISTINCT FROM sale.retailer_id
    AND retailers.retailer IS NOT DISTINCT FROM sale.retailer
