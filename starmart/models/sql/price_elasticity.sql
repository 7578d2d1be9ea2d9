-- Least squares lines from log price to log units.
SELECT product, sales_method, count(*) AS n_rows,
       regr_slope(ln(units_sold), ln(price_per_unit)) AS elasticity,
       regr_intercept(ln(units_sold), ln(price_per_unit)) AS intercept
FROM sales_raw
WHERE product IS NOT NULL AND sales_method IS NOT NULL AND price_per_unit > 0 AND units_sold > 0
GROUP BY product, sales_method
HAVING count(*) >= 10 AND count(DISTINCT price_per_unit) >= 2
