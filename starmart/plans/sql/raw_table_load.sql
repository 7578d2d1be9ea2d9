-- Typed lines of the files in which every value fits.
WITH refused AS (
    SELECT src_file
    FROM sheet_values
    UNPIVOT (number FOR field IN (
        retailer_id, price_per_unit, units_sold, total_sales, operating_proft, operating_margin))
    WHERE isinf(number)
       OR (field NOT IN ('retailer_id', 'operating_margin') AND NOT isnan(number)
           AND round(number) NOT BETWEEN -2147483648 AND 2147483647)
)
SELECT line_id, src_file, retailer,
       if(isfinite(retailer_id), regexp_replace(retailer_id::VARCHAR, '\.0$', ''), NULL)
           AS retailer_id,
       invoice_date::DATE AS invoice_date, region, state, city, product,
       try_cast(round(price_per_unit) AS INTEGER) AS price_per_unit,
       try_cast(round(units_sold) AS INTEGER) AS units_sold,
       try_cast(round(total_sales) AS INTEGER) AS total_sales,
       try_cast(round(operating_proft) AS INTEGER) AS operating_proft,
       if(isnan(operating_margin), NULL, operating_margin) AS operating_margin,
       sales_method, promo_code
FROM sheet_values
WHERE src_file NOT IN (SELECT src_file FROM refused)
