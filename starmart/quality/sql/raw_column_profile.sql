-- Nulls, distinct values and extremes of each sale field.
WITH sales AS (
    SELECT * REPLACE (if(isnan(operating_margin), NULL, operating_margin) AS operating_margin)
    FROM sales_raw
), fields (field, n_filled, n_distinct, min_number, max_number, min_date, max_date, max_length) AS (
    SELECT 'retailer', count(retailer), count(DISTINCT retailer),
           NULL, NULL, NULL, NULL, max(length(retailer))::INTEGER FROM sales
    UNION ALL
    SELECT 'retailer_id', count(retailer_id), count(DISTINCT retailer_id),
           NULL, NULL, NULL, NULL, max(length(retailer_id))::INTEGER FROM sales
    UNION ALL
    SELECT 'invoice_date', count(invoice_date), count(DISTINCT invoice_date),
           NULL, NULL, min(invoice_date), max(invoice_date), NULL FROM sales
    UNION ALL
    SELECT 'region', count(region), count(DISTINCT region),
           NULL, NULL, NULL, NULL, max(length(region))::INTEGER FROM sales
    UNION ALL
    SELECT 'state', count(state), count(DISTINCT state),
           NULL, NULL, NULL, NULL, max(length(state))::INTEGER FROM sales
    UNION ALL
    SELECT 'city', count(city), count(DISTINCT city),
           NULL, NULL, NULL, NULL, max(length(city))::INTEGER FROM sales
    UNION ALL
    SELECT 'product', count(product), count(DISTINCT product),
           NULL, NULL, NULL, NULL, max(length(product))::INTEGER FROM sales
    UNION ALL
    SELECT 'price_per_unit', count(price_per_unit), count(DISTINCT price_per_unit),
           min(price_per_unit)::DOUBLE, max(price_per_unit)::DOUBLE, NULL, NULL, NULL FROM sales
    UNION ALL
    SELECT 'units_sold', count(units_sold), count(DISTINCT units_sold),
           min(units_sold)::DOUBLE, max(units_sold)::DOUBLE, NULL, NULL, NULL FROM sales
    UNION ALL
    SELECT 'total_sales', count(total_sales), count(DISTINCT total_sales),
           min(total_sales)::DOUBLE, max(total_sales)::DOUBLE, NULL, NULL, NULL FROM sales
    UNION ALL
    SELECT 'operating_proft', count(operating_proft), count(DISTINCT operating_proft),
           min(operating_proft)::DOUBLE, max(operating_proft)::DOUBLE, NULL, NULL, NULL FROM sales
    UNION ALL
    SELECT 'operating_margin', count(operating_margin), count(DISTINCT operating_margin),
           min(operating_margin)::DOUBLE, max(operating_margin)::DOUBLE, NULL, NULL, NULL FROM sales
    UNION ALL
    SELECT 'sales_method', count(sales_method), count(DISTINCT sales_method),
           NULL, NULL, NULL, NULL, max(length(sales_method))::INTEGER FROM sales
)
SELECT field, (SELECT count(*) FROM sales) AS n_rows,
       (SELECT count(*) FROM sales) - n_filled AS n_null, * EXCLUDE (field, n_filled)
FROM fields
