-- What both fact tables must add up to per region and state.
WITH states AS (
    SELECT region AS region_name, state AS state_name, count(*) AS raw_rows,
           coalesce(sum(total_sales), 0)::BIGINT AS raw_revenue
    FROM sales_raw
    GROUP BY region, state
)
SELECT *, raw_rows AS fact_rows, raw_revenue AS fact_revenue,
       sum(raw_rows) OVER (PARTITION BY state_name)::BIGINT AS by_name_rows,
       sum(raw_revenue) OVER (PARTITION BY state_name)::BIGINT AS by_name_revenue,
       by_name_rows > raw_rows AS inflated
FROM states
