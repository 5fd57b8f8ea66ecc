-- Live agreement value spread over the product's batches.
WITH
cur AS (
    SELECT * FROM batch_master WHERE BATCH_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BATCH_ID
                               ORDER BY _RAW_LOAD_TS DESC NULLS LAST, UPDATED_AT DESC NULLS LAST) = 1
),
agr AS (
    SELECT * FROM customer_agreements
    QUALIFY row_number() OVER (PARTITION BY AGREEMENT_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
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
)
SELECT * FROM pro
