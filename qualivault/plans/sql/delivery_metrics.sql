-- Per-batch delivery counts and on-time rate.
WITH
deliv AS (
    SELECT * FROM batch_fulfillment
    WHERE BATCH_ID IS NOT NULL AND BATCH_ID <> 'NO_BATCH_AVAILABLE'
    QUALIFY row_number() OVER (PARTITION BY FULFILLMENT_ID ORDER BY _RAW_LOAD_TS) = 1
),
dm AS (
    SELECT BATCH_ID, count(*) AS TOTAL_DELIVERIES,
           count(*) FILTER (WHERE upper(coalesce(DELIVERY_STATUS, '')) IN ('ON_TIME','DELIVERED','ON TIME')) AS ON_TIME_COUNT,
           count(*) FILTER (WHERE contains(upper(coalesce(DELIVERY_STATUS, '')), 'DELAY')) AS DELAYED_DELIVERIES,
           count(*) FILTER (WHERE upper(coalesce(DELIVERY_STATUS, '')) IN ('FAILED','REJECTED','NOT_DELIVERED')) AS FAILED_DELIVERIES
    FROM deliv GROUP BY BATCH_ID
),
dmr AS (
    SELECT *, CAST(round(CAST(100.0 * ON_TIME_COUNT / TOTAL_DELIVERIES AS DECIMAL(38,10)), 2) AS DOUBLE) AS ON_TIME_RATE_PCT FROM dm
)
SELECT BATCH_ID, TOTAL_DELIVERIES, ON_TIME_COUNT, DELAYED_DELIVERIES, FAILED_DELIVERIES, ON_TIME_RATE_PCT
FROM dmr
