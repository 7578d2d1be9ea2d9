-- Cities under their own states, numbered by first appearance.
WITH firsts AS (
    SELECT *,
           min(row_id) OVER (PARTITION BY region, state) AS first_state,
           min(row_id) OVER (PARTITION BY region, state, city) AS first_city
    FROM sales_raw
)
SELECT DISTINCT city AS city_name,
       dense_rank() OVER (ORDER BY first_state)::INTEGER AS state_id,
       dense_rank() OVER (ORDER BY first_city)::INTEGER AS city_id
FROM firsts
