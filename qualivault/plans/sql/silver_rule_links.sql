-- Batch-rule links from raw records (case-sensitive rules).
WITH
cur AS (
    SELECT * FROM batch_master WHERE BATCH_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BATCH_ID
                               ORDER BY _RAW_LOAD_TS DESC NULLS LAST, UPDATED_AT DESC NULLS LAST) = 1
),
rule_cur AS (
    SELECT * FROM penalty_rules
    QUALIFY row_number() OVER (PARTITION BY PENALTY_RULE_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
),
rules AS (SELECT PENALTY_RULE_ID, APPLICABLE_PRODUCT_TYPE FROM rule_cur WHERE IS_ACTIVE = 'TRUE'),
t AS (
    SELECT BATCH_ID,
           count(DISTINCT TEST_ID) FILTER (WHERE RESULT_STATUS IN ('FAIL','OOS')) AS F,
           count(DISTINCT TEST_ID) FILTER (WHERE RESULT_STATUS IN ('FAIL','OOS') AND TEST_NAME = 'Endotoxin Test') AS E
    FROM lab_tests WHERE BATCH_ID IS NOT NULL GROUP BY BATCH_ID
),
s AS (SELECT BATCH_ID, count(DISTINCT SENSOR_ID) AS S FROM sensor_readings WHERE BATCH_ID IS NOT NULL GROUP BY BATCH_ID),
d AS (
    SELECT BATCH_ID, count(DISTINCT DEVIATION_ID) FILTER (WHERE SEVERITY = 'Critical') AS C,
           count(DISTINCT DEVIATION_ID) AS N
    FROM deviations WHERE BATCH_ID IS NOT NULL GROUP BY BATCH_ID
),
ctx AS (
    SELECT c.BATCH_ID, c.PRODUCT_TYPE,
           CASE WHEN START_TIME IS NULL OR END_TIME IS NULL THEN 1 ELSE date_diff('hour', START_TIME, END_TIME) END AS H,
           coalesce(t.F, 0) AS F, coalesce(t.E, 0) AS E, coalesce(s.S, 0) AS S,
           coalesce(d.C, 0) AS C, coalesce(d.N, 0) AS N
    FROM cur c LEFT JOIN t USING (BATCH_ID) LEFT JOIN s USING (BATCH_ID) LEFT JOIN d USING (BATCH_ID)
),
trig AS (
    SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-001' AS K FROM ctx WHERE F >= 2
    UNION ALL SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-002' FROM ctx WHERE H NOT IN (0, 1) AND S * 1.0 / H >= 2
    UNION ALL SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-003' FROM ctx WHERE C >= 1
    UNION ALL SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-005' FROM ctx WHERE N >= 5
    UNION ALL SELECT BATCH_ID, PRODUCT_TYPE, 'FDA-PEN-009' FROM ctx WHERE E >= 1
)
SELECT DISTINCT t.BATCH_ID, r.PENALTY_RULE_ID, sha256(t.BATCH_ID || '|' || r.PENALTY_RULE_ID) AS HK_LINK
FROM trig t JOIN rules r ON r.PENALTY_RULE_ID = t.K
WHERE r.APPLICABLE_PRODUCT_TYPE IS NULL OR r.APPLICABLE_PRODUCT_TYPE = t.PRODUCT_TYPE
