-- Sensor satellite (type and location combinations).
SELECT sha256(SENSOR_ID) AS HK_SENSOR, SENSOR_ID, SENSOR_TYPE, LOCATION, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM sensor_readings WHERE SENSOR_ID IS NOT NULL GROUP BY SENSOR_ID, SENSOR_TYPE, LOCATION
