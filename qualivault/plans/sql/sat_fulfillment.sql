-- Delivery satellite on the batch-agreement link.
SELECT DISTINCT FULFILLMENT_ID, sha256(BATCH_ID || '|' || AGREEMENT_ID || '|' || PRODUCT_ID) AS HK_LINK,
       _RAW_LOAD_TS AS LOAD_DATE, FULFILLED_QTY, FULFILLMENT_DATE, DELIVERY_STATUS, DELAY_DAYS
FROM batch_fulfillment
WHERE BATCH_ID IS NOT NULL AND BATCH_ID <> 'NO_BATCH_AVAILABLE'
  AND AGREEMENT_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL
