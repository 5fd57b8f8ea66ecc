-- Per-batch duration in hour boundaries and attributes.
WITH
cur AS (
    SELECT * FROM batch_master WHERE BATCH_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BATCH_ID
                               ORDER BY _RAW_LOAD_TS DESC NULLS LAST, UPDATED_AT DESC NULLS LAST) = 1
),
dur AS (
    SELECT BATCH_ID, CAST(CASE WHEN START_TIME IS NULL OR END_TIME IS NULL THEN 8 ELSE date_diff('hour', START_TIME, END_TIME) END AS BIGINT) AS BATCH_DURATION_HOURS,
           PRODUCT_TYPE, PRODUCT_NAME, BATCH_SIZE, PROCESS_STAGE, PLANT_ID, LINE_ID, START_TIME
    FROM cur
)
SELECT BATCH_ID, BATCH_DURATION_HOURS, PRODUCT_TYPE, PRODUCT_NAME, BATCH_SIZE, PROCESS_STAGE, PLANT_ID, LINE_ID
FROM dur
