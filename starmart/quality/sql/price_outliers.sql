-- Prices more than five times away from their product's lower median.
WITH priced AS (
    SELECT row_id, product, price_per_unit, count(*) OVER (PARTITION BY product) AS n_priced,
           row_number() OVER (PARTITION BY product ORDER BY price_per_unit) AS position
    FROM sales_raw
    WHERE product IS NOT NULL AND price_per_unit > 0
), medians AS (
    SELECT product, price_per_unit AS median_price
    FROM priced
    WHERE position = ceil(n_priced / 2) AND n_priced >= 5
)
SELECT row_id, product, price_per_unit, median_price, n_priced
FROM priced
JOIN medians USING (product)
WHERE price_per_unit > 5::BIGINT * median_price OR 5::BIGINT * price_per_unit < median_price
