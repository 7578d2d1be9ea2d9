-- Text lines whose cells all fit, typed.
WITH blank AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS marks
), cells AS (
    SELECT line_id, src_file, field, cell_text,
           CASE WHEN regexp_full_match(cell_text, ' *0000-.*|.*/0000 *') THEN NULL
                WHEN regexp_full_match(
                    cell_text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                    THEN try_strptime(trim(cell_text, ' ')[:10], '%Y-%m-%d')::DATE
                WHEN regexp_full_match(cell_text, ' *\d\d?/\d\d?/\d{4} *')
                    THEN try_strptime(trim(cell_text, ' '), '%m/%d/%Y')::DATE
           END AS day,
           CASE WHEN regexp_full_match(cell_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN coalesce(try_cast(trim(cell_text, ' ') AS DOUBLE), 'inf'::DOUBLE)
           END AS number
    FROM sheet_text
    UNPIVOT (cell_text FOR field IN (
        invoice_date, price_per_unit, units_sold, total_sales, operating_proft, operating_margin))
    WHERE cell_text NOT IN (SELECT unnest(marks) FROM blank)
), checked AS (
    SELECT *,
           CASE WHEN field = 'invoice_date' THEN if(day IS NULL, 'bad_date', NULL)
                WHEN number IS NULL THEN 'bad_number'
                WHEN isinf(number) THEN 'out_of_range'
                WHEN field != 'operating_margin'
                     AND round(number) NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
           END AS reason
    FROM cells
), lines AS (
    SELECT line_id, count(reason) AS n_faults,
           any_value(day) FILTER (field = 'invoice_date') AS invoice_date,
           any_value(number) FILTER (field = 'price_per_unit') AS price_per_unit,
           any_value(number) FILTER (field = 'units_sold') AS units_sold,
           any_value(number) FILTER (field = 'total_sales') AS total_sales,
           any_value(number) FILTER (field = 'operating_proft') AS operating_proft,
           any_value(number) FILTER (field = 'operating_margin') AS operating_margin
    FROM checked
    GROUP BY line_id
)
SELECT line_id, src_file,
       if(retailer IN (SELECT unnest(marks) FROM blank), NULL, retailer) AS retailer,
       if(retailer_id IN (SELECT unnest(marks) FROM blank), NULL, retailer_id) AS retailer_id,
       lines.invoice_date,
       if(region IN (SELECT unnest(marks) FROM blank), NULL, region) AS region,
       if(state IN (SELECT unnest(marks) FROM blank), NULL, state) AS state,
       if(city IN (SELECT unnest(marks) FROM blank), NULL, city) AS city,
       if(product IN (SELECT unnest(marks) FROM blank), NULL, product) AS product,
       round(lines.price_per_unit)::INTEGER AS price_per_unit,
       round(lines.units_sold)::INTEGER AS units_sold,
       round(lines.total_sales)::INTEGER AS total_sales,
       round(lines.operating_proft)::INTEGER AS operating_proft,
       lines.operating_margin,
       if(sales_method IN (SELECT unnest(marks) FROM blank), NULL, sales_method) AS sales_method,
       promo_code
FROM sheet_text
LEFT JOIN lines USING (line_id)
WHERE coalesce(n_faults, 0) = 0
