-- Every agreement's current terms with the sums over its deliveries.
WITH terms AS (
    SELECT * FROM customer_agreements
    QUALIFY row_number() OVER (PARTITION BY AGREEMENT_ID ORDER BY _RAW_LOAD_TS DESC) = 1
), done AS (
    SELECT AGREEMENT_ID, count(*) AS n, sum(coalesce(FULFILLED_QTY, 0)) AS qty, sum(coalesce(DELAY_DAYS, 0)) AS late
    FROM (SELECT DISTINCT ON (FULFILLMENT_ID) * FROM batch_fulfillment WHERE BATCH_ID <> 'NO_BATCH_AVAILABLE')
    GROUP BY AGREEMENT_ID
), sums AS (
    SELECT terms.*, coalesce(n, 0) AS n, coalesce(qty, 0) AS qty,
           coalesce(late, 0) * coalesce(PENALTY_PCT_PER_DAY, 0) / 100 * coalesce(TOTAL_VALUE, 0) AS accrued,
           coalesce(TOTAL_VALUE, 0) * MAX_PENALTY_PCT / 100 AS most
    FROM terms LEFT JOIN done USING (AGREEMENT_ID)
)
SELECT AGREEMENT_ID, CUSTOMER_ID, CURRENCY, AGREED_QTY, n AS DELIVERIES, qty AS FULFILLED_QTY,
       CASE WHEN AGREED_QTY IS NOT NULL THEN greatest(AGREED_QTY::DOUBLE - qty, 0) END AS OPEN_QTY,
       qty * coalesce(UNIT_PRICE, 0) AS REVENUE, accrued AS ACCRUED_PENALTY,
       greatest(CASE WHEN most IS NULL THEN accrued ELSE least(accrued, most) END, 0) AS PENALTY_DUE
FROM sums
