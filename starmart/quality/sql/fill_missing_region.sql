-- The region of a state's latest sale up to each sale that lacks one.
WITH donors AS (
    SELECT state, invoice_date, arg_max(region, row_id) AS region, max(row_id) AS row_id
    FROM sales_raw
    WHERE region IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY state, invoice_date
)
SELECT sale.row_id, sale.state, donors.region AS filled_region, donors.row_id AS donor_row_id
FROM sales_raw AS sale
LEFT JOIN donors ON donors.state = sale.state
    AND donors.invoice_date <= coalesce(sale.invoice_date, 'infinity'::DATE)
WHERE sale.state IS NOT NULL AND sale.region IS NULL
QUALIFY row_number() OVER (PARTITION BY sale.row_id ORDER BY donors.invoice_date DESC) = 1
