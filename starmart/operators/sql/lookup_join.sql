-- Each price beside the first price of its product.
SELECT row_id, product, price_per_unit,
       first_value(price_per_unit) OVER (PARTITION BY product ORDER BY row_id) AS first_price
FROM sales_raw
