-- Totals per file once resent files have their newest version.
WITH newest AS (
    SELECT *
    FROM sales_resent
    QUALIFY version_no = max(version_no) OVER (PARTITION BY src_file)
), replaced AS (
    SELECT src_file, version_no, units_sold, total_sales FROM newest
    UNION ALL
    SELECT src_file, NULL, units_sold, total_sales
    FROM sales_raw
    WHERE src_file NOT IN (SELECT src_file FROM sales_resent)
)
SELECT src_file, version_no, count(*) AS n_rows, sum(units_sold)::BIGINT AS units,
       sum(total_sales)::BIGINT AS revenue
FROM replaced
GROUP BY src_file, version_no
