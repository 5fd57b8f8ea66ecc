-- Per-batch laboratory aggregates.
WITH
ids AS (SELECT DISTINCT BATCH_ID FROM batch_master WHERE BATCH_ID IS NOT NULL),
tests AS (
    SELECT * FROM lab_tests
    QUALIFY row_number() OVER (PARTITION BY TEST_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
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
)
SELECT * FROM lab
