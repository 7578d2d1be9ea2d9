-- Places by first appearance, with new sales counting after all old ones.
WITH grown AS (
    SELECT * EXCLUDE (promo_code), false AS is_new FROM sales_raw
    UNION ALL
    SELECT DISTINCT *, true FROM sales_incoming WHERE row_id NOT IN (SELECT row_id FROM sales_raw)
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY is_new, row_id) AS position
    FROM grown
), firsts AS (
    SELECT *,
           min(position) OVER (PARTITION BY region) AS first_region,
           min(position) OVER (PARTITION BY region, state) AS first_state,
           min(position) OVER (PARTITION BY region, state, city) AS first_city
    FROM ordered
), counted AS (
    SELECT *, (SELECT count(*) FROM sales_raw) AS n_old
    FROM firsts
)
SELECT DISTINCT dense_rank() OVER (ORDER BY first_city)::INTEGER AS city_id, city AS city_name,
       dense_rank() OVER (ORDER BY first_state)::INTEGER AS state_id, state AS state_name,
       dense_rank() OVER (ORDER BY first_region)::INTEGER AS region_id, region AS region_name,
       (first_region > n_old)::INTEGER + (first_state > n_old)::INTEGER
           + (first_city > n_old)::INTEGER AS new_levels
FROM counted
