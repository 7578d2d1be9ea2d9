-- Text dates as days, or the fault that they have.
WITH parsed AS (
    SELECT line_id, invoice_date AS cell,
           CASE WHEN regexp_full_match(cell, ' *0000-.*|.*/0000 *') THEN NULL
                WHEN regexp_full_match(
                    cell, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                    THEN try_strptime(trim(cell, ' ')[:10], '%Y-%m-%d')::DATE
                WHEN regexp_full_match(cell, ' *\d\d?/\d\d?/\d{4} *')
                    THEN try_strptime(trim(cell, ' '), '%m/%d/%Y')::DATE
           END AS day
    FROM sheet_text
), blank AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS marks
)
SELECT line_id, day AS invoice_date,
       if(day IS NULL AND cell NOT IN (SELECT unnest(marks) FROM blank), 'bad_date', NULL) AS fault
FROM parsed
