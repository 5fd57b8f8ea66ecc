-- Profit and loss under each decision.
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
),
deliv AS (
    SELECT * FROM batch_fulfillment
    WHERE BATCH_ID IS NOT NULL AND BATCH_ID <> 'NO_BATCH_AVAILABLE'
    QUALIFY row_number() OVER (PARTITION BY FULFILLMENT_ID ORDER BY _RAW_LOAD_TS) = 1
),
agr AS (
    SELECT * FROM customer_agreements
    QUALIFY row_number() OVER (PARTITION BY AGREEMENT_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
),
frev AS (
    SELECT d.BATCH_ID,
           sum(coalesce(d.FULFILLED_QTY, 0) * coalesce(a.UNIT_PRICE, 0)) AS FULFILLED_REVENUE,
           sum(coalesce(d.DELAY_DAYS, 0) * coalesce(a.PENALTY_PCT_PER_DAY, 0) / 100 * coalesce(a.TOTAL_VALUE, 0)) AS FULFILLMENT_PENALTY
    FROM deliv d LEFT JOIN agr a ON a.AGREEMENT_ID = d.AGREEMENT_ID
    GROUP BY d.BATCH_ID
),
live AS (
    SELECT * FROM agr WHERE STATUS IS NOT NULL AND upper(STATUS) NOT IN ('CANCELLED', 'EXPIRED')
),
nprod AS (
    SELECT PRODUCT_ID, count(*) AS N FROM cur WHERE PRODUCT_ID IS NOT NULL GROUP BY PRODUCT_ID
),
pro AS (
    SELECT c.BATCH_ID, c.PRODUCT_ID,
           sum(coalesce(l.TOTAL_VALUE, 0) / n.N) AS AGR_COMMITTED_REVENUE,
           sum(coalesce(l.TOTAL_VALUE, 0) * coalesce(l.MAX_PENALTY_PCT, 0) / 100 / n.N) AS AGR_PENALTY_EXPOSURE
    FROM cur c JOIN nprod n ON n.PRODUCT_ID = c.PRODUCT_ID
    JOIN live l ON l.PRODUCT_ID = c.PRODUCT_ID
    GROUP BY c.BATCH_ID, c.PRODUCT_ID
),
mats AS (
    SELECT * FROM material_purchases
    QUALIFY row_number() OVER (PARTITION BY MATERIAL_ID ORDER BY _RAW_LOAD_TS) = 1
),
mat AS (
    SELECT BATCH_ID, sum(coalesce(TOTAL_COST, 0)) AS TOTAL_MATERIAL_COST, count(*) AS LOTS
    FROM mats WHERE BATCH_ID IN (SELECT BATCH_ID FROM ids) GROUP BY BATCH_ID
),
fin0 AS (
    SELECT c.BATCH_ID,
           coalesce(nullif(f.FULFILLED_REVENUE, 0), p.AGR_COMMITTED_REVENUE, 0) AS R,
           coalesce(nullif(f.FULFILLMENT_PENALTY, 0), p.AGR_PENALTY_EXPOSURE, 0) AS P,
           coalesce(m.TOTAL_MATERIAL_COST, 0) AS M
    FROM cur c LEFT JOIN frev f USING (BATCH_ID) LEFT JOIN pro p USING (BATCH_ID)
    LEFT JOIN mat m USING (BATCH_ID)
),
fin AS (
    SELECT BATCH_ID,
           CAST(round(CAST(R AS DECIMAL(38,10)), 2) AS DOUBLE) AS TOTAL_COMMITTED_REVENUE,
           CAST(round(CAST(M AS DECIMAL(38,10)), 2) AS DOUBLE) AS TOTAL_MATERIAL_COST,
           CAST(round(CAST(R - M AS DECIMAL(38,10)), 2) AS DOUBLE) AS GROSS_MARGIN,
           CASE WHEN R > 0 THEN CAST(round(CAST((R - M) / R * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE 0.0 END AS GROSS_MARGIN_PCT,
           CAST(round(CAST(P AS DECIMAL(38,10)), 2) AS DOUBLE) AS TOTAL_PENALTY_EXPOSURE,
           CASE WHEN R > 0 THEN CAST(round(CAST(M / R AS DECIMAL(38,10)), 4) AS DOUBLE) ELSE 0.0 END AS COST_PER_BATCH_UNIT,
           CASE WHEN R > 0 THEN CAST(round(CAST(P / R AS DECIMAL(38,10)), 4) AS DOUBLE) ELSE 0.0 END AS PENALTY_TO_REVENUE_RATIO
    FROM fin0
),
rule_cur AS (
    SELECT * FROM penalty_rules
    QUALIFY row_number() OVER (PARTITION BY PENALTY_RULE_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
),
active AS (
    SELECT PENALTY_RULE_ID, CFR_REFERENCE, VIOLATION_TYPE, VIOLATION_CATEGORY, APPLICABLE_PRODUCT_TYPE,
           MIN_PENALTY_USD, MAX_PENALTY_USD,
           coalesce(upper(AUTO_BLOCK_RELEASE) = 'TRUE', FALSE) AS AUTO_BLOCK_RELEASE,
           coalesce(upper(MANDATORY_CAPA) = 'TRUE', FALSE) AS MANDATORY_CAPA,
           REGULATORY_HOLD_DAYS
    FROM rule_cur WHERE upper(IS_ACTIVE) = 'TRUE'
),
trig AS (
    SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-001' AS K FROM q WHERE FAILED_TESTS + OOS_COUNT >= 2
    UNION ALL SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-002' FROM q
        WHERE BATCH_DURATION_HOURS NOT IN (0, 1) AND TOTAL_IOT_VIOLATIONS * 1.0 / BATCH_DURATION_HOURS >= 2
    UNION ALL SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-003' FROM q WHERE CRITICAL_DEVIATION_COUNT >= 1
    UNION ALL SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-005' FROM q WHERE TOTAL_DEVIATIONS >= 5
    UNION ALL SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-009' FROM q WHERE ENDOTOXIN_FAIL_FLAG = 1
),
viol AS (
    SELECT DISTINCT t.BATCH_ID, a.PENALTY_RULE_ID, a.CFR_REFERENCE, a.VIOLATION_TYPE, a.VIOLATION_CATEGORY,
           a.AUTO_BLOCK_RELEASE, a.MANDATORY_CAPA, a.REGULATORY_HOLD_DAYS,
           CAST(round(CAST((a.MIN_PENALTY_USD + a.MAX_PENALTY_USD) / 2 AS DECIMAL(38,10)), 2) AS DOUBLE) AS ESTIMATED_PENALTY_USD
    FROM (SELECT BATCH_ID, PRODUCT_TYPE, K FROM trig) t
    JOIN active a ON a.PENALTY_RULE_ID = t.K
    WHERE a.APPLICABLE_PRODUCT_TYPE IS NULL OR a.APPLICABLE_PRODUCT_TYPE = t.PRODUCT_TYPE
    UNION
    SELECT q.BATCH_ID, a.PENALTY_RULE_ID, a.CFR_REFERENCE, a.VIOLATION_TYPE, a.VIOLATION_CATEGORY,
           a.AUTO_BLOCK_RELEASE, a.MANDATORY_CAPA, a.REGULATORY_HOLD_DAYS,
           CAST(round(CAST((a.MIN_PENALTY_USD + a.MAX_PENALTY_USD) / 2 AS DECIMAL(38,10)), 2) AS DOUBLE)
    FROM q JOIN active a ON a.AUTO_BLOCK_RELEASE
        AND a.PENALTY_RULE_ID NOT IN ('FDA-PEN-001', 'FDA-PEN-002', 'FDA-PEN-003', 'FDA-PEN-005', 'FDA-PEN-009')
    WHERE q.STERILITY_FAIL_FLAG = 1
      AND (a.APPLICABLE_PRODUCT_TYPE IS NULL OR a.APPLICABLE_PRODUCT_TYPE = q.PRODUCT_TYPE)
),
over AS (
    SELECT BATCH_ID,
           CAST(max(CASE WHEN AUTO_BLOCK_RELEASE THEN 1 ELSE 0 END) AS INTEGER) AS HAS_AUTO_BLOCK_RULE,
           CAST(max(CASE WHEN MANDATORY_CAPA THEN 1 ELSE 0 END) AS INTEGER) AS HAS_MANDATORY_CAPA,
           CAST(max(coalesce(REGULATORY_HOLD_DAYS, 0)) AS INTEGER) AS MAX_HOLD_DAYS,
           count(*) AS FDA_VIOLATION_COUNT,
           count(*) FILTER (WHERE VIOLATION_CATEGORY = 'CRITICAL') AS FDA_CRITICAL_VIOLATIONS,
           count(*) FILTER (WHERE VIOLATION_CATEGORY = 'MAJOR') AS FDA_MAJOR_VIOLATIONS,
           sum(coalesce(ESTIMATED_PENALTY_USD, 0.0)) AS TOTAL_ESTIMATED_PENALTY_USD,
           max(CASE WHEN VIOLATION_CATEGORY = 'CRITICAL' THEN CFR_REFERENCE END) AS CRITICAL_CFR_REFERENCE,
           CAST(round(CAST(count(*) FILTER (WHERE VIOLATION_CATEGORY = 'CRITICAL') * 1.0 / count(*) AS DECIMAL(38,10)), 4) AS DOUBLE) AS FDA_CRITICAL_RATE
    FROM viol GROUP BY BATCH_ID
)
, base AS (
    SELECT f.BATCH_ID, CAST(f.TOTAL_COMMITTED_REVENUE AS DECIMAL(38,4)) AS R,
           CAST(f.TOTAL_PENALTY_EXPOSURE AS DECIMAL(38,4)) AS P,
           CAST(f.TOTAL_MATERIAL_COST AS DECIMAL(38,4)) AS M,
           f.TOTAL_PENALTY_EXPOSURE AS PD, coalesce(o.TOTAL_ESTIMATED_PENALTY_USD, 0.0) AS E
    FROM fin f LEFT JOIN over o USING (BATCH_ID)
)
SELECT BATCH_ID, 'RELEASE' AS DECISION, CAST(round(R - 0.10 * P, 2) AS DOUBLE) AS FINAL_REVENUE,
       CAST(round(R - 0.10 * P - M, 2) AS DOUBLE) AS FINAL_PROFIT, 0.0 AS PENALTY_APPLIED FROM base
UNION ALL
SELECT BATCH_ID, 'RETEST', CAST(round(0.90 * R - 0.30 * P, 2) AS DOUBLE),
       CAST(round(0.90 * R - 0.30 * P - M, 2) AS DOUBLE), 0.3 * PD FROM base
UNION ALL
SELECT BATCH_ID, 'HOLD', CAST(round(-0.05 * M, 2) AS DOUBLE), CAST(round(-P - M, 2) AS DOUBLE), 0.3 * PD FROM base
UNION ALL
SELECT BATCH_ID, 'REJECT', CAST(round(-P - M, 2) AS DOUBLE), CAST(round(-P - M, 2) AS DOUBLE), PD + E FROM base
