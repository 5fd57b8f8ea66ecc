-- Batch satellite versions with the current one marked.
WITH v AS (
    SELECT DISTINCT ON (BATCH_ID, _RAW_LOAD_TS, UPDATED_AT)
           BATCH_ID, _RAW_LOAD_TS AS LOAD_DATE, UPDATED_AT, BATCH_STATUS, PRODUCT_ID,
           START_TIME, END_TIME, BATCH_SIZE
    FROM batch_master WHERE BATCH_ID IS NOT NULL
)
SELECT sha256(BATCH_ID) AS HK_BATCH, BATCH_ID, LOAD_DATE, UPDATED_AT, BATCH_STATUS, PRODUCT_ID,
       START_TIME, END_TIME, BATCH_SIZE,
       row_number() OVER (PARTITION BY BATCH_ID ORDER BY LOAD_DATE DESC NULLS LAST,
                                                      UPDATED_AT DESC NULLS LAST) = 1 AS IS_CURRENT
FROM v
