-- Per-batch sensor aggregates.
WITH
ids AS (SELECT DISTINCT BATCH_ID FROM batch_master WHERE BATCH_ID IS NOT NULL),
reads AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY READING_ID
                               ORDER BY INGESTED_AT DESC NULLS LAST, _RAW_LOAD_TS DESC NULLS LAST) = 1
),
sen AS (
    SELECT BATCH_ID,
           avg(CASE WHEN upper(SENSOR_TYPE) = 'TEMP' THEN SENSOR_VALUE END) AS TEMP_AVG,
           stddev_samp(CASE WHEN upper(SENSOR_TYPE) = 'TEMP' THEN SENSOR_VALUE END) AS TEMP_STDDEV,
           count(*) FILTER (WHERE upper(SENSOR_TYPE) = 'TEMP' AND upper(IS_OUT_OF_RANGE) = 'TRUE') AS TEMP_VIOLATION_COUNT,
           avg(CASE WHEN upper(SENSOR_TYPE) = 'TEMP' AND upper(IS_OUT_OF_RANGE) = 'TRUE'
                         AND coalesce(THRESHOLD_MAX > THRESHOLD_MIN, FALSE)
                    THEN abs(SENSOR_VALUE - (THRESHOLD_MIN + THRESHOLD_MAX) / 2) ELSE 0.0 END) AS AVG_TEMP_DEVIATION_C,
           5 * count(*) FILTER (WHERE upper(SENSOR_TYPE) = 'TEMP' AND upper(IS_OUT_OF_RANGE) = 'TRUE') AS TEMP_MAX_EXCURSION_MINS,
           count(*) FILTER (WHERE upper(SENSOR_TYPE) = 'HUMIDITY' AND upper(IS_OUT_OF_RANGE) = 'TRUE') AS HUMIDITY_VIOLATION_COUNT,
           count(*) FILTER (WHERE upper(SENSOR_TYPE) = 'PRESSURE' AND upper(IS_OUT_OF_RANGE) = 'TRUE') AS PRESSURE_VIOLATION_COUNT,
           count(*) FILTER (WHERE upper(IS_OUT_OF_RANGE) = 'TRUE') AS TOTAL_IOT_VIOLATIONS,
           count(*) AS TOTAL_SENSOR_READINGS
    FROM reads WHERE BATCH_ID IN (SELECT BATCH_ID FROM ids)
    GROUP BY BATCH_ID
)
SELECT BATCH_ID, TEMP_AVG, TEMP_STDDEV, TEMP_VIOLATION_COUNT, AVG_TEMP_DEVIATION_C, TEMP_MAX_EXCURSION_MINS,
       HUMIDITY_VIOLATION_COUNT, PRESSURE_VIOLATION_COUNT, TOTAL_IOT_VIOLATIONS, TOTAL_SENSOR_READINGS
FROM sen
