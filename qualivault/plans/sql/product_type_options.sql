-- Distinct product types of current batch records.
WITH
cur AS (
    SELECT * FROM batch_master WHERE BATCH_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BATCH_ID
                               ORDER BY _RAW_LOAD_TS DESC NULLS LAST, UPDATED_AT DESC NULLS LAST) = 1
)
SELECT CAST(row_number() OVER (ORDER BY PRODUCT_TYPE COLLATE "C") AS INTEGER) AS OPTION_NO, PRODUCT_TYPE, count(*) AS BATCHES
FROM cur WHERE PRODUCT_TYPE IS NOT NULL GROUP BY PRODUCT_TYPE
