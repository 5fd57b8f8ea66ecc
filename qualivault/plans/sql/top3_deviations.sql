-- Top three deviation types per batch.
WITH
ids AS (SELECT DISTINCT BATCH_ID FROM batch_master WHERE BATCH_ID IS NOT NULL),
devs AS (
    SELECT * FROM deviations
    QUALIFY row_number() OVER (PARTITION BY DEVIATION_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
)
, ranked AS (
    SELECT BATCH_ID, DEVIATION_TYPE,
           row_number() OVER (PARTITION BY BATCH_ID ORDER BY
               CASE DEVIATION_TYPE WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'MAJOR' THEN 3 ELSE 4 END,
               _RAW_LOAD_TS DESC, DEVIATION_ID) AS RN
    FROM devs WHERE BATCH_ID IN (SELECT BATCH_ID FROM ids)
)
SELECT BATCH_ID,
       max(CASE WHEN RN = 1 THEN DEVIATION_TYPE END) AS DEVIATION_1_NAME,
       max(CASE WHEN RN = 2 THEN DEVIATION_TYPE END) AS DEVIATION_2_NAME,
       max(CASE WHEN RN = 3 THEN DEVIATION_TYPE END) AS DEVIATION_3_NAME
FROM ranked GROUP BY BATCH_ID
