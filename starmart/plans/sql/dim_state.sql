-- States under their regions, numbered by first appearance.
WITH firsts AS (
    SELECT *,
           min(row_id) OVER (PARTITION BY region) AS first_region,
           min(row_id) OVER (PARTITION BY region, state) AS first_state
    FROM sales_raw
)
SELECT DISTINCT state AS state_name,
       dense_rank() OVER (ORDER BY first_region)::INTEGER AS region_id,
       dense_rank() OVER (ORDER BY first_state)::INTEGER AS state_id
FROM firsts
