-- Events of known batches from six feeds; outside the batch feed each record counts by its latest copy.
WITH latest_readings AS (
  SELECT * FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY READING_ID ORDER BY INGESTED_AT DESC NULLS LAST) = 1),
latest_tests AS (
  SELECT * FROM lab_tests QUALIFY row_number() OVER (PARTITION BY TEST_ID ORDER BY _RAW_LOAD_TS DESC) = 1),
latest_deviations AS (
  SELECT * FROM deviations QUALIFY row_number() OVER (PARTITION BY DEVIATION_ID ORDER BY _RAW_LOAD_TS DESC) = 1),
latest_deliveries AS (
  SELECT * FROM batch_fulfillment QUALIFY row_number() OVER (PARTITION BY FULFILLMENT_ID ORDER BY _RAW_LOAD_TS DESC) = 1),
latest_actions AS (
  SELECT * FROM audit_trail QUALIFY row_number() OVER (PARTITION BY AUDIT_ID ORDER BY _RAW_LOAD_TS DESC) = 1),
events AS (
  SELECT DISTINCT BATCH_ID, UPDATED_AT AS EVENT_TIME, 'BATCH' AS SOURCE, BATCH_ID AS RECORD_ID, BATCH_STATUS AS DETAIL
  FROM batch_master
  UNION ALL SELECT BATCH_ID, EVENT_TIMESTAMP, 'SENSOR', READING_ID, SENSOR_TYPE
  FROM latest_readings WHERE upper(IS_OUT_OF_RANGE) = 'TRUE'
  UNION ALL SELECT BATCH_ID, TEST_TIMESTAMP, 'LAB_TEST', TEST_ID, RESULT_STATUS FROM latest_tests
  UNION ALL SELECT BATCH_ID, REPORTED_AT, 'DEVIATION', DEVIATION_ID, SEVERITY FROM latest_deviations
  UNION ALL SELECT BATCH_ID, CAST(FULFILLMENT_DATE AS TIMESTAMP), 'DELIVERY', FULFILLMENT_ID, DELIVERY_STATUS
  FROM latest_deliveries
  UNION ALL SELECT BATCH_ID, EVENT_TIMESTAMP, 'AUDIT', AUDIT_ID, ACTION_TYPE FROM latest_actions)
SELECT BATCH_ID,
       row_number() OVER (PARTITION BY BATCH_ID ORDER BY EVENT_TIME NULLS LAST, SOURCE, RECORD_ID) AS EVENT_NO,
       EVENT_TIME, SOURCE, RECORD_ID, DETAIL
FROM events WHERE BATCH_ID IN (SELECT BATCH_ID FROM batch_master)
