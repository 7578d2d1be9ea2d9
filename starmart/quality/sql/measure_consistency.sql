-- Totals and profits that contradict the other measures.
SELECT row_id, 'total' AS check_name, total_sales AS stated,
       (price_per_unit::BIGINT * units_sold)::DOUBLE AS expected
FROM sales_raw
WHERE 2 * abs(total_sales - price_per_unit::HUGEINT * units_sold) > abs(units_sold::BIGINT) + 1
UNION ALL
SELECT row_id, 'profit', operating_proft, total_sales * operating_margin
FROM sales_raw
WHERE isfinite(operating_margin) AND abs(operating_proft - total_sales * operating_margin) > 1
