-- First load of the batch-sensor link with readings per pair.
SELECT BATCH_ID, SENSOR_ID, sha256(BATCH_ID || '|' || SENSOR_ID) AS HK_LINK,
       min(_RAW_LOAD_TS) AS LOAD_DATE, count(DISTINCT READING_ID) AS READINGS
FROM sensor_readings WHERE BATCH_ID IS NOT NULL AND SENSOR_ID IS NOT NULL
GROUP BY BATCH_ID, SENSOR_ID
