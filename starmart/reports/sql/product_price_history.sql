-- Runs of selling days with one closing price.
WITH days AS (
    SELECT product, invoice_date, arg_max(price_per_unit, row_id) AS price
    FROM sales_raw
    WHERE product IS NOT NULL AND invoice_date IS NOT NULL AND price_per_unit IS NOT NULL
    GROUP BY product, invoice_date
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY invoice_date)
              - row_number() OVER (PARTITION BY product, price ORDER BY invoice_date) AS run
    FROM days
), versions AS (
    SELECT product, price, min(invoice_date) AS valid_from, count(*) AS n_days
    FROM runs
    GROUP BY product, price, run
)
SELECT product AS product_name, (row_number() OVER history)::INTEGER AS version_no,
       price AS price_per_unit, valid_from, lead(valid_from) OVER history AS valid_to, n_days
FROM versions
WINDOW history AS (PARTITION BY product ORDER BY valid_from)
