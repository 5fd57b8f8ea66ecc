-- Latest delivered record of every batch.
WITH
cur AS (
    SELECT * FROM batch_master WHERE BATCH_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BATCH_ID
                               ORDER BY _RAW_LOAD_TS DESC NULLS LAST, UPDATED_AT DESC NULLS LAST) = 1
)
SELECT BATCH_ID, PRODUCT_ID, BATCH_STATUS, START_TIME, END_TIME, UPDATED_AT, _RAW_LOAD_TS,
       * EXCLUDE (BATCH_ID, PRODUCT_ID, BATCH_STATUS, START_TIME, END_TIME, UPDATED_AT, _RAW_LOAD_TS)
FROM cur
