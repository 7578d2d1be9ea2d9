-- Text cells that fit no declared type.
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
)
SELECT line_id, field, src_file, cell_text, reason
FROM checked
WHERE reason IS NOT NULL
