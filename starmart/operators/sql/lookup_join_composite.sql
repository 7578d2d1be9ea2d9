-- Each sale beside the revenue of its city.
SELECT row_id, state, city, total_sales,
       sum(total_sales) OVER (PARTITION BY state, city)::BIGINT AS city_revenue
FROM sales_raw
