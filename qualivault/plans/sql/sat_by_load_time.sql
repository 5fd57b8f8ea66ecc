-- Agreement, lab-test, deviation and rule satellites by load time.
WITH v AS (
    SELECT DISTINCT 'AGREEMENT' AS SATELLITE, AGREEMENT_ID AS BUSINESS_KEY, sha256(AGREEMENT_ID) AS HASH_KEY, _RAW_LOAD_TS AS LOAD_DATE
    FROM customer_agreements WHERE AGREEMENT_ID IS NOT NULL
UNION ALL
    SELECT DISTINCT 'LAB_TEST' AS SATELLITE, TEST_ID AS BUSINESS_KEY, sha256(TEST_ID) AS HASH_KEY, _RAW_LOAD_TS AS LOAD_DATE
    FROM lab_tests WHERE TEST_ID IS NOT NULL
UNION ALL
    SELECT DISTINCT 'DEVIATION' AS SATELLITE, DEVIATION_ID AS BUSINESS_KEY, sha256(DEVIATION_ID) AS HASH_KEY, _RAW_LOAD_TS AS LOAD_DATE
    FROM deviations WHERE DEVIATION_ID IS NOT NULL
UNION ALL
    SELECT DISTINCT 'FDA_RULE' AS SATELLITE, PENALTY_RULE_ID AS BUSINESS_KEY, sha256(PENALTY_RULE_ID) AS HASH_KEY, _RAW_LOAD_TS AS LOAD_DATE
    FROM penalty_rules WHERE PENALTY_RULE_ID IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY SATELLITE, BUSINESS_KEY ORDER BY LOAD_DATE DESC) = 1 AS IS_CURRENT
FROM v
