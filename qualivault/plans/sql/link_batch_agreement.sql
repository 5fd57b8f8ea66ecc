-- First load of the batch-agreement-product link.
SELECT BATCH_ID, AGREEMENT_ID, PRODUCT_ID,
       sha256(BATCH_ID || '|' || AGREEMENT_ID || '|' || PRODUCT_ID) AS HK_LINK,
       min(_RAW_LOAD_TS) AS LOAD_DATE
FROM batch_fulfillment
WHERE BATCH_ID IS NOT NULL AND BATCH_ID <> 'NO_BATCH_AVAILABLE'
  AND AGREEMENT_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL
GROUP BY BATCH_ID, AGREEMENT_ID, PRODUCT_ID
