-- The most used spelling among labels that fold alike.
WITH spellings AS (
    SELECT field, spelling, count(*) AS n_rows, min(row_id) AS first_row_id,
           trim(regexp_replace(lower(nfc_normalize(spelling)), '[ \t\n\r\xA0]+', ' ', 'g'), ' ')
               AS fold
    FROM sales_raw
    UNPIVOT (spelling FOR field IN (retailer, region, state, city, product, sales_method))
    GROUP BY field, spelling
)
SELECT field, spelling, n_rows,
       first_value(spelling) OVER (PARTITION BY field, fold ORDER BY n_rows DESC, first_row_id)
           AS standard,
       count(*) OVER (PARTITION BY field, fold) AS n_spellings
FROM spellings
