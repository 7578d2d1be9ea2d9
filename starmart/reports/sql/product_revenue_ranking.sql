-- All products by revenue with running totals.
WITH products AS (
    SELECT product AS product_name, coalesce(sum(total_sales), 0)::BIGINT AS revenue,
           coalesce(sum(operating_proft), 0)::BIGINT AS profit
    FROM sales_raw
    GROUP BY product
)
SELECT row_number() OVER ranking AS place, *,
       (sum(revenue) OVER ranking)::BIGINT AS cumulative_revenue,
       cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM products
WINDOW ranking AS (ORDER BY revenue DESC, product_name NULLS LAST)
