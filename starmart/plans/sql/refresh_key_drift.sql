-- Members whose key differs before and after the corrections.
WITH winners AS (
    SELECT *
    FROM sale_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT * FROM winners WHERE change_type = 'upsert'
    UNION ALL BY NAME
    SELECT * FROM sales_raw WHERE row_id NOT IN (SELECT row_id FROM winners)
), sides AS (
    SELECT 'old' AS side, row_id, region, state, city, product, sales_method FROM sales_raw
    UNION ALL
    SELECT 'new', row_id, region, state, city, product, sales_method FROM corrected
), members (side, row_id, dimension, member_name, parent_state, parent_region) AS (
    SELECT side, row_id, 'city', city, state, region FROM sides
    UNION ALL SELECT side, row_id, 'state', state, NULL, region FROM sides
    UNION ALL SELECT side, row_id, 'region', region, NULL, NULL FROM sides
    UNION ALL SELECT side, row_id, 'product', product, NULL, NULL FROM sides
    UNION ALL SELECT side, row_id, 'sales_method', sales_method, NULL, NULL FROM sides
), keyed AS (
    SELECT side, dimension, member_name, parent_state, parent_region,
           row_number() OVER (PARTITION BY side, dimension ORDER BY min(row_id))::INTEGER AS key
    FROM members
    GROUP BY side, dimension, member_name, parent_state, parent_region
)
SELECT dimension, member_name, parent_state, parent_region,
       max(key) FILTER (side = 'old') AS old_key, max(key) FILTER (side = 'new') AS new_key
FROM keyed
GROUP BY dimension, member_name, parent_state, parent_region
HAVING old_key IS DISTINCT FROM new_key
