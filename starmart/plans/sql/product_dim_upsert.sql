-- Products by first appearance, with new sales counting after all old ones.
WITH grown AS (
    SELECT * EXCLUDE (promo_code), false AS is_new FROM sales_raw
    UNION ALL
    SELECT DISTINCT *, true FROM sales_incoming WHERE row_id NOT IN (SELECT row_id FROM sales_raw)
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY is_new, row_id) AS position
    FROM grown
)
SELECT product AS product_name, first(price_per_unit ORDER BY position) AS price_per_unit,
       row_number() OVER (ORDER BY min(position))::INTEGER AS product_id, bool_and(is_new) AS is_new
FROM ordered
GROUP BY product
