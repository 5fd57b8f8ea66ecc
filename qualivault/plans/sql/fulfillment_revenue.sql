-- Delivery revenue and delay penalty per delivered batch id.
WITH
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
)
SELECT * FROM frev
