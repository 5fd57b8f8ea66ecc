-- First load of the five two-way links.
SELECT 'BATCH_PRODUCT' AS LINK, BATCH_ID AS KEY_1, PRODUCT_ID AS KEY_2, sha256(BATCH_ID || '|' || PRODUCT_ID) AS HK_LINK,
       min(_RAW_LOAD_TS) AS LOAD_DATE
FROM batch_master WHERE BATCH_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL GROUP BY BATCH_ID, PRODUCT_ID
UNION ALL
SELECT 'CUSTOMER_AGREEMENT' AS LINK, CUSTOMER_ID AS KEY_1, AGREEMENT_ID AS KEY_2, sha256(CUSTOMER_ID || '|' || AGREEMENT_ID) AS HK_LINK,
       min(_RAW_LOAD_TS) AS LOAD_DATE
FROM customer_agreements WHERE CUSTOMER_ID IS NOT NULL AND AGREEMENT_ID IS NOT NULL GROUP BY CUSTOMER_ID, AGREEMENT_ID
UNION ALL
SELECT 'AGREEMENT_PRODUCT' AS LINK, AGREEMENT_ID AS KEY_1, PRODUCT_ID AS KEY_2, sha256(AGREEMENT_ID || '|' || PRODUCT_ID) AS HK_LINK,
       min(_RAW_LOAD_TS) AS LOAD_DATE
FROM customer_agreements WHERE AGREEMENT_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL GROUP BY AGREEMENT_ID, PRODUCT_ID
UNION ALL
SELECT 'BATCH_LAB_TEST' AS LINK, BATCH_ID AS KEY_1, TEST_ID AS KEY_2, sha256(BATCH_ID || '|' || TEST_ID) AS HK_LINK,
       min(_RAW_LOAD_TS) AS LOAD_DATE
FROM lab_tests WHERE BATCH_ID IS NOT NULL AND TEST_ID IS NOT NULL GROUP BY BATCH_ID, TEST_ID
UNION ALL
SELECT 'BATCH_DEVIATION' AS LINK, BATCH_ID AS KEY_1, DEVIATION_ID AS KEY_2, sha256(BATCH_ID || '|' || DEVIATION_ID) AS HK_LINK,
       min(_RAW_LOAD_TS) AS LOAD_DATE
FROM deviations WHERE BATCH_ID IS NOT NULL AND DEVIATION_ID IS NOT NULL GROUP BY BATCH_ID, DEVIATION_ID
