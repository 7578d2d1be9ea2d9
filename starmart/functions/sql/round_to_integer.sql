-- Amounts rounded half away from zero, and those that are too large for that.
SELECT line_id,
       try_cast(round(price_per_unit) AS INTEGER) AS price_per_unit,
       try_cast(round(units_sold) AS INTEGER) AS units_sold,
       try_cast(round(total_sales) AS INTEGER) AS total_sales,
       try_cast(round(operating_proft) AS INTEGER) AS operating_proft,
       nullif(concat_ws(', ',
           if(NOT isnan(s.price_per_unit) AND try_cast(round(s.price_per_unit) AS INTEGER) IS NULL,
              'price_per_unit: out_of_range', NULL),
           if(NOT isnan(s.units_sold) AND try_cast(round(s.units_sold) AS INTEGER) IS NULL,
              'units_sold: out_of_range', NULL),
           if(NOT isnan(s.total_sales) AND try_cast(round(s.total_sales) AS INTEGER) IS NULL,
              'total_sales: out_of_range', NULL),
           if(NOT isnan(s.operating_proft) AND try_cast(round(s.operating_proft) AS INTEGER) IS NULL,
              'operating_proft: out_of_range', NULL)
       ), '') AS fault
FROM sheet_values s
