-- First load of the other seven hubs.
SELECT 'PRODUCT' AS HUB, PRODUCT_ID AS BUSINESS_KEY, sha256(PRODUCT_ID) AS HASH_KEY, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM batch_master WHERE PRODUCT_ID IS NOT NULL GROUP BY PRODUCT_ID
UNION ALL
SELECT 'CUSTOMER' AS HUB, CUSTOMER_ID AS BUSINESS_KEY, sha256(CUSTOMER_ID) AS HASH_KEY, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM customer_agreements WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID
UNION ALL
SELECT 'AGREEMENT' AS HUB, AGREEMENT_ID AS BUSINESS_KEY, sha256(AGREEMENT_ID) AS HASH_KEY, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM customer_agreements WHERE AGREEMENT_ID IS NOT NULL GROUP BY AGREEMENT_ID
UNION ALL
SELECT 'SENSOR' AS HUB, SENSOR_ID AS BUSINESS_KEY, sha256(SENSOR_ID) AS HASH_KEY, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM sensor_readings WHERE SENSOR_ID IS NOT NULL GROUP BY SENSOR_ID
UNION ALL
SELECT 'LAB_TEST' AS HUB, TEST_ID AS BUSINESS_KEY, sha256(TEST_ID) AS HASH_KEY, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM lab_tests WHERE TEST_ID IS NOT NULL GROUP BY TEST_ID
UNION ALL
SELECT 'DEVIATION' AS HUB, DEVIATION_ID AS BUSINESS_KEY, sha256(DEVIATION_ID) AS HASH_KEY, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM deviations WHERE DEVIATION_ID IS NOT NULL GROUP BY DEVIATION_ID
UNION ALL
SELECT 'FDA_RULE' AS HUB, PENALTY_RULE_ID AS BUSINESS_KEY, sha256(PENALTY_RULE_ID) AS HASH_KEY, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM penalty_rules WHERE PENALTY_RULE_ID IS NOT NULL GROUP BY PENALTY_RULE_ID
