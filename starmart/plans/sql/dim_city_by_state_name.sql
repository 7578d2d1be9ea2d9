-- Cities under every state that has their state's name.
WITH states AS (
    SELECT region, state, row_number() OVER (ORDER BY min(row_id))::INTEGER AS state_id
    FROM sales_raw
    GROUP BY region, state
), cities AS (
    SELECT city, state, min(row_id) AS first_row_id
    FROM sales_raw
    GROUP BY city, state
)
SELECT city AS city_name, state_id,
       row_number() OVER (ORDER BY first_row_id, state_id)::INTEGER AS city_id
FROM cities
JOIN states ON cities.state IS NOT DISTINCT FROM states.state
