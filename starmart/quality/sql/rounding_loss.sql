-- Revenue per file as written and as rounded.
WITH amounts AS (
    SELECT src_file, try_cast(round(total_sales) AS INTEGER) AS stored,
           if(stored IS NULL, NULL, total_sales) AS given
    FROM sheet_values
)
SELECT src_file, count(*) AS n_rows, count(stored) AS n_usable,
       count(*) FILTER (stored > given) AS n_raised, count(*) FILTER (stored < given) AS n_lowered,
       -- Even a compensated sum loses digits when very large amounts cancel out.
       coalesce(sum(trunc(given)) + fsum(given - trunc(given)), 0) AS sheet_revenue,
       coalesce(sum(stored), 0)::BIGINT AS stored_revenue
FROM amounts
GROUP BY src_file
