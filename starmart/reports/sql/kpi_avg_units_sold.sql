-- Mean units per order.
SELECT avg(units_sold) AS avg_units_sold
FROM sales_raw
