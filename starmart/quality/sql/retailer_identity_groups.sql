-- Ids joined by chains of shared names.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT retailer_id, retailer
    FROM sales_raw
    WHERE retailer_id IS NOT NULL
), reachable (retailer_id, other_id) AS (
    SELECT retailer_id, retailer_id FROM pairs
    UNION
    SELECT reachable.retailer_id, there.retailer_id
    FROM reachable
    JOIN pairs AS here ON here.retailer_id = reachable.other_id
    JOIN pairs AS there ON there.retailer = here.retailer
), members AS (
    SELECT retailer_id, min(other_id) AS group_id
    FROM reachable
    GROUP BY retailer_id
), totals AS (
    SELECT group_id, count(DISTINCT retailer_id) AS n_ids, count(DISTINCT retailer) AS n_names,
           coalesce(sum(total_sales), 0)::BIGINT AS group_revenue
    FROM members
    JOIN sales_raw USING (retailer_id)
    GROUP BY group_id
)
SELECT retailer_id, group_id, n_ids, n_names, group_revenue
FROM members
JOIN totals USING (group_id)
