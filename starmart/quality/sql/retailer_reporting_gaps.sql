-- Two weeks or more between successive selling days of a retailer.
SELECT retailer_id,
       lag(invoice_date) OVER (PARTITION BY retailer_id ORDER BY invoice_date) AS last_sale,
       invoice_date AS next_sale, (next_sale - last_sale - 1)::INTEGER AS silent_days
FROM sales_raw
WHERE retailer_id IS NOT NULL AND invoice_date IS NOT NULL
QUALIFY silent_days >= 14
