-- Per-batch financial features.
WITH
ids AS (SELECT DISTINCT BATCH_ID FROM batch_master WHERE BATCH_ID IS NOT NULL),
cur AS (
    SELECT * FROM batch_master WHERE BATCH_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BATCH_ID
                               ORDER BY _RAW_LOAD_TS DESC NULLS LAST, UPDATED_AT DESC NULLS LAST) = 1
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
)
SELECT * FROM fin
