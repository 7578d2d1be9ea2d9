-- Sales at four depths of geography, with shares of the parent.
WITH places AS (
    SELECT (3 - grouping(region) - grouping(state) - grouping(city))::INTEGER AS depth,
           region, state, city, count(*) AS n_orders, count(DISTINCT retailer_id) AS n_retailers,
           sum(total_sales)::BIGINT AS revenue, sum(operating_proft)::BIGINT AS profit
    FROM sales_raw
    GROUP BY ROLLUP (region, state, city)
    HAVING count(*) > 0
)
SELECT child.*, child.revenue / nullif(parent.revenue, 0) AS share_of_parent
FROM places AS child
LEFT JOIN places AS parent ON parent.depth = child.depth - 1
    AND parent.region IS NOT DISTINCT FROM if(child.depth > 1, child.region, NULL)
    AND parent.state IS NOT DISTINCT FROM if(child.depth > 2, child.state, NULL)
