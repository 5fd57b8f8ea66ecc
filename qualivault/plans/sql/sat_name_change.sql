-- Product and customer satellites (first-seen combinations).
SELECT 'PRODUCT' AS SATELLITE, PRODUCT_ID AS BUSINESS_KEY, PRODUCT_NAME AS NAME, PRODUCT_TYPE AS TYPE,
       CAST(NULL AS VARCHAR) AS MARKET, min(_RAW_LOAD_TS) AS LOAD_DATE
FROM batch_master WHERE PRODUCT_ID IS NOT NULL GROUP BY PRODUCT_ID, PRODUCT_NAME, PRODUCT_TYPE
UNION ALL
SELECT 'CUSTOMER', CUSTOMER_ID, CUSTOMER_NAME, CUSTOMER_TYPE, REGULATORY_MARKET, min(_RAW_LOAD_TS)
FROM customer_agreements WHERE CUSTOMER_ID IS NOT NULL
GROUP BY CUSTOMER_ID, CUSTOMER_NAME, CUSTOMER_TYPE, REGULATORY_MARKET
