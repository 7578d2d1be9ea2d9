-- Natural keys that occur with several values.
WITH pairs (rule_name, key_value, value, row_id) AS (
    SELECT 'id_to_name', retailer_id, retailer, row_id FROM sales_raw
    UNION ALL SELECT 'name_to_id', retailer, retailer_id, row_id FROM sales_raw
    UNION ALL SELECT 'state_to_region', state, region, row_id FROM sales_raw
    UNION ALL SELECT 'city_to_state', city, state, row_id FROM sales_raw
    UNION ALL SELECT 'product_to_price', product, price_per_unit::VARCHAR, row_id FROM sales_raw
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY rule_name, key_value, value) AS n_alike,
           first_value(value) OVER (PARTITION BY rule_name, key_value ORDER BY row_id) AS original
    FROM pairs
    WHERE key_value IS NOT NULL
)
SELECT rule_name, key_value, count(DISTINCT [value]) AS n_values, count(*) AS n_rows,
       count(*) - max(n_alike) AS n_minority_rows,
       min(row_id) FILTER (value IS DISTINCT FROM original) AS first_conflict_row_id
FROM compared
GROUP BY rule_name, key_value
HAVING n_values > 1
