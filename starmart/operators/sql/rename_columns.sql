-- The raw table with its profit column repaired.
SELECT * RENAME (operating_proft AS operating_profit)
FROM sales_raw
