-- Numeric ids as plain text, for ids that DuckDB prints without an exponent.
SELECT line_id,
       if(isfinite(retailer_id), regexp_replace(retailer_id::VARCHAR, '\.0$', ''), NULL)
           AS retailer_id
FROM sheet_values
