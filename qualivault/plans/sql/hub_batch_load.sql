-- First load of the batch hub.
SELECT sha256(BATCH_ID) AS HK_BATCH, BATCH_ID, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM batch_master WHERE BATCH_ID IS NOT NULL GROUP BY BATCH_ID
