-- Each region's monthly revenue against earlier months.
WITH months AS (
    SELECT region, date_trunc('month', invoice_date)::DATE AS month_start,
           coalesce(sum(total_sales), 0)::BIGINT AS revenue
    FROM sales_raw
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, last_month.revenue AS previous_month_revenue,
       last_year.revenue AS previous_year_revenue,
       sum(this.revenue) OVER (PARTITION BY this.region, year(this.month_start)
                               ORDER BY this.month_start)::BIGINT AS ytd_revenue,
       (this.revenue - last_year.revenue) / nullif(abs(last_year.revenue), 0) AS yoy_growth
FROM months AS this
LEFT JOIN months AS last_month ON last_month.region IS NOT DISTINCT FROM this.region
    AND last_month.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.region IS NOT DISTINCT FROM this.region
    AND last_year.month_start = this.month_start - INTERVAL 12 MONTH
