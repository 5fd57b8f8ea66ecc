-- Ten batches with most critical deviations.
WITH
ids AS (SELECT DISTINCT BATCH_ID FROM batch_master WHERE BATCH_ID IS NOT NULL),
cur AS (
    SELECT * FROM batch_master WHERE BATCH_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BATCH_ID
                               ORDER BY _RAW_LOAD_TS DESC NULLS LAST, UPDATED_AT DESC NULLS LAST) = 1
),
tests AS (
    SELECT * FROM lab_tests
    QUALIFY row_number() OVER (PARTITION BY TEST_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
),
reads AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY READING_ID
                               ORDER BY INGESTED_AT DESC NULLS LAST, _RAW_LOAD_TS DESC NULLS LAST) = 1
),
devs AS (
    SELECT * FROM deviations
    QUALIFY row_number() OVER (PARTITION BY DEVIATION_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
),
lab AS (
    SELECT t.BATCH_ID,
           count(*) AS TOTAL_TESTS,
           count(*) FILTER (WHERE RESULT_STATUS = 'FAIL') AS FAILED_TESTS,
           count(*) FILTER (WHERE RESULT_STATUS = 'OOS') AS OOS_COUNT,
           count(*) FILTER (WHERE RESULT_STATUS = 'BORDERLINE') AS BORDERLINE_COUNT,
           count(*) FILTER (WHERE RESULT_STATUS = 'PASS') AS PASSED_TESTS,
           CAST(max(CASE WHEN upper(TEST_NAME) LIKE '%STERILITY%' AND RESULT_STATUS IN ('FAIL','OOS') THEN 1 ELSE 0 END) AS INTEGER) AS STERILITY_FAIL_FLAG,
           CAST(max(CASE WHEN upper(TEST_NAME) LIKE '%ENDOTOXIN%' AND RESULT_STATUS IN ('FAIL','OOS') THEN 1 ELSE 0 END) AS INTEGER) AS ENDOTOXIN_FAIL_FLAG,
           CAST(max(CASE WHEN upper(TEST_NAME) LIKE '%POTENCY%' AND RESULT_STATUS IN ('FAIL','OOS') THEN 1 ELSE 0 END) AS INTEGER) AS POTENCY_FAIL_FLAG,
           avg(CASE WHEN coalesce(SPEC_MAX - SPEC_MIN <= 0, TRUE) THEN 0.0
                    ELSE abs(TEST_RESULT - (SPEC_MIN + SPEC_MAX) / 2) / ((SPEC_MAX - SPEC_MIN) / 2) END)
               AS AVG_SPEC_DISTANCE_NORMALIZED
    FROM tests t WHERE t.BATCH_ID IN (SELECT BATCH_ID FROM ids)
    GROUP BY t.BATCH_ID
),
rep AS (
    SELECT BATCH_ID, count(*) FILTER (WHERE upper(trim(REPEAT_TEST_FLAG)) = 'TRUE') AS REPEAT_TEST_COUNT
    FROM tests WHERE BATCH_ID IS NOT NULL GROUP BY BATCH_ID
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
),
dev AS (
    SELECT BATCH_ID,
           count(*) AS TOTAL_DEVIATIONS,
           count(*) FILTER (WHERE upper(SEVERITY) = 'CRITICAL') AS CRITICAL_DEVIATION_COUNT,
           count(*) FILTER (WHERE upper(SEVERITY) = 'HIGH') AS HIGH_DEVIATION_COUNT,
           count(*) FILTER (WHERE upper(SEVERITY) IN ('MEDIUM','LOW')) AS LOW_MED_DEVIATION_COUNT,
           CAST(sum(CASE WHEN upper(SEVERITY) = 'CRITICAL' THEN 3 WHEN upper(SEVERITY) = 'HIGH' THEN 2 ELSE 1 END) AS BIGINT) AS WEIGHTED_DEVIATION_SCORE,
           count(*) FILTER (WHERE coalesce(contains(upper(DEVIATION_TYPE), 'PROCESS'), FALSE)) AS PROCESS_DEVIATION_COUNT,
           count(*) FILTER (WHERE coalesce(contains(upper(DEVIATION_TYPE), 'EQUIPMENT'), FALSE)) AS EQUIPMENT_DEVIATION_COUNT,
           count(*) FILTER (WHERE coalesce(contains(upper(DEVIATION_TYPE), 'HUMAN') OR contains(upper(DEVIATION_TYPE), 'OPERATOR'), FALSE)) AS HUMAN_DEVIATION_COUNT,
           count(*) FILTER (WHERE coalesce(contains(upper(DEVIATION_TYPE), 'ENVIRONMENT'), FALSE)) AS ENV_DEVIATION_COUNT
    FROM devs WHERE BATCH_ID IN (SELECT BATCH_ID FROM ids)
    GROUP BY BATCH_ID
),
dur AS (
    SELECT BATCH_ID, CAST(CASE WHEN START_TIME IS NULL OR END_TIME IS NULL THEN 8 ELSE date_diff('hour', START_TIME, END_TIME) END AS BIGINT) AS BATCH_DURATION_HOURS,
           PRODUCT_TYPE, PRODUCT_NAME, BATCH_SIZE, PROCESS_STAGE, PLANT_ID, LINE_ID, START_TIME
    FROM cur
),
qf AS (
    SELECT d.BATCH_ID, d.PRODUCT_TYPE, d.BATCH_DURATION_HOURS,
           coalesce(l.TOTAL_TESTS, 0) AS TOTAL_TESTS, coalesce(l.FAILED_TESTS, 0) AS FAILED_TESTS,
           coalesce(l.OOS_COUNT, 0) AS OOS_COUNT, coalesce(l.BORDERLINE_COUNT, 0) AS BORDERLINE_COUNT,
           coalesce(l.PASSED_TESTS, 0) AS PASSED_TESTS,
           coalesce(l.STERILITY_FAIL_FLAG, 0) AS STERILITY_FAIL_FLAG,
           coalesce(l.ENDOTOXIN_FAIL_FLAG, 0) AS ENDOTOXIN_FAIL_FLAG,
           coalesce(s.TEMP_VIOLATION_COUNT, 0) AS TEMP_VIOLATION_COUNT,
           coalesce(s.HUMIDITY_VIOLATION_COUNT, 0) AS HUMIDITY_VIOLATION_COUNT,
           coalesce(s.PRESSURE_VIOLATION_COUNT, 0) AS PRESSURE_VIOLATION_COUNT,
           coalesce(s.TOTAL_IOT_VIOLATIONS, 0) AS TOTAL_IOT_VIOLATIONS,
           s.AVG_TEMP_DEVIATION_C, s.TEMP_AVG, s.TEMP_STDDEV,
           coalesce(s.TOTAL_SENSOR_READINGS, 1) AS TOTAL_SENSOR_READINGS,
           coalesce(v.TOTAL_DEVIATIONS, 0) AS TOTAL_DEVIATIONS,
           coalesce(v.CRITICAL_DEVIATION_COUNT, 0) AS CRITICAL_DEVIATION_COUNT,
           coalesce(v.HIGH_DEVIATION_COUNT, 0) AS HIGH_DEVIATION_COUNT,
           coalesce(v.WEIGHTED_DEVIATION_SCORE, 0) AS WEIGHTED_DEVIATION_SCORE,
           coalesce(v.PROCESS_DEVIATION_COUNT, 0) AS PROCESS_DEVIATION_COUNT,
           coalesce(v.EQUIPMENT_DEVIATION_COUNT, 0) AS EQUIPMENT_DEVIATION_COUNT,
           coalesce(v.HUMAN_DEVIATION_COUNT, 0) AS HUMAN_DEVIATION_COUNT,
           coalesce(r.REPEAT_TEST_COUNT, 0) AS REPEAT_TEST_COUNT,
           coalesce(s.TEMP_MAX_EXCURSION_MINS, 0) AS TEMP_MAX_EXCURSION_MINS,
           d.BATCH_SIZE, d.PROCESS_STAGE, d.PLANT_ID, d.START_TIME
    FROM dur d
    LEFT JOIN lab l USING (BATCH_ID) LEFT JOIN sen s USING (BATCH_ID)
    LEFT JOIN dev v USING (BATCH_ID) LEFT JOIN rep r USING (BATCH_ID)
),
q AS (
    SELECT *,
           CAST(round(CAST(100.0 * PASSED_TESTS / nullif(TOTAL_TESTS, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS PASS_RATE_PCT,
           CAST(round(CAST(OOS_COUNT * 1.0 / nullif(TOTAL_TESTS, 0) AS DECIMAL(38,10)), 4) AS DOUBLE) AS OOS_RATE_PCT,
           CAST(round(CAST(FAILED_TESTS * 1.0 / nullif(TOTAL_TESTS, 0) AS DECIMAL(38,10)), 4) AS DOUBLE) AS FAIL_RATE_PCT,
           CAST(STERILITY_FAIL_FLAG * ENDOTOXIN_FAIL_FLAG AS INTEGER) AS STERILITY_X_ENDOTOXIN,
           CAST(round(CAST(TOTAL_IOT_VIOLATIONS * 1.0 / nullif(TOTAL_SENSOR_READINGS, 0) AS DECIMAL(38,10)), 4) AS DOUBLE) AS IOT_VIOLATION_DENSITY,
           CAST(round(CAST(TEMP_VIOLATION_COUNT * 1.0 * BATCH_DURATION_HOURS AS DECIMAL(38,10)), 2) AS DOUBLE) AS TEMP_X_DURATION,
           CAST(round(CAST(TOTAL_DEVIATIONS * 1.0 / nullif(BATCH_DURATION_HOURS, 0) AS DECIMAL(38,10)), 4) AS DOUBLE) AS DEVIATION_DENSITY,
           CAST(round(CAST(CRITICAL_DEVIATION_COUNT * 1.0 / nullif(TOTAL_DEVIATIONS, 0) AS DECIMAL(38,10)), 4) AS DOUBLE) AS CRITICAL_DEV_RATE,
           CAST(TEMP_VIOLATION_COUNT * CRITICAL_DEVIATION_COUNT AS BIGINT) AS TEMP_X_CRITICAL_DEV,
           CAST(round(CAST(coalesce(TEMP_STDDEV, 0.0) / nullif(abs(coalesce(TEMP_AVG, 1.0)), 0) AS DECIMAL(38,10)), 4) AS DOUBLE) AS PROCESS_VARIANCE
    FROM qf
)
SELECT CAST(row_number() OVER (ORDER BY CRITICAL_DEVIATION_COUNT DESC, BATCH_ID) AS INTEGER) AS RANK_NO,
       BATCH_ID, CRITICAL_DEVIATION_COUNT, HIGH_DEVIATION_COUNT, TOTAL_DEVIATIONS, WEIGHTED_DEVIATION_SCORE
FROM q ORDER BY CRITICAL_DEVIATION_COUNT DESC, BATCH_ID LIMIT 10
