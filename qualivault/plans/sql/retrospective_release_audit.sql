-- Findings against each released batch, from the latest copies on file at two moments: its release, and now.
WITH released AS (
  SELECT BATCH_ID, min(_RAW_LOAD_TS) AS RELEASED_AT FROM batch_master WHERE BATCH_STATUS = 'RELEASED' GROUP BY BATCH_ID),
moments AS (
  SELECT BATCH_ID, 'THEN' AS MOMENT, RELEASED_AT AS AT FROM released
  UNION ALL SELECT BATCH_ID, 'NOW', TIMESTAMP '9999-01-01' FROM released),
tests AS (
  SELECT m.BATCH_ID, m.MOMENT, count(*) FILTER (WHERE f.OWNER = m.BATCH_ID AND f.FOUND) AS N
  FROM moments m
  JOIN (SELECT DISTINCT TEST_ID, BATCH_ID FROM lab_tests) own ON own.BATCH_ID = m.BATCH_ID
  JOIN LATERAL (
    SELECT r.BATCH_ID AS OWNER, RESULT_STATUS IN ('FAIL', 'OOS') AS FOUND FROM lab_tests r
    WHERE r.TEST_ID = own.TEST_ID AND r._RAW_LOAD_TS <= m.AT ORDER BY r._RAW_LOAD_TS DESC NULLS LAST LIMIT 1) f ON true
  GROUP BY m.BATCH_ID, m.MOMENT),
readings AS (
  SELECT m.BATCH_ID, m.MOMENT, count(*) FILTER (WHERE f.OWNER = m.BATCH_ID AND f.FOUND) AS N
  FROM moments m
  JOIN (SELECT DISTINCT READING_ID, BATCH_ID FROM sensor_readings) own ON own.BATCH_ID = m.BATCH_ID
  JOIN LATERAL (
    SELECT r.BATCH_ID AS OWNER, upper(IS_OUT_OF_RANGE) = 'TRUE' AS FOUND FROM sensor_readings r
    WHERE r.READING_ID = own.READING_ID AND r._RAW_LOAD_TS <= m.AT ORDER BY r.INGESTED_AT DESC NULLS LAST LIMIT 1) f ON true
  GROUP BY m.BATCH_ID, m.MOMENT),
devs AS (
  SELECT m.BATCH_ID, m.MOMENT, count(*) FILTER (WHERE f.OWNER = m.BATCH_ID AND f.FOUND) AS N
  FROM moments m
  JOIN (SELECT DISTINCT DEVIATION_ID, BATCH_ID FROM deviations) own ON own.BATCH_ID = m.BATCH_ID
  JOIN LATERAL (
    SELECT r.BATCH_ID AS OWNER, upper(SEVERITY) = 'CRITICAL' AS FOUND FROM deviations r
    WHERE r.DEVIATION_ID = own.DEVIATION_ID AND r._RAW_LOAD_TS <= m.AT ORDER BY r._RAW_LOAD_TS DESC NULLS LAST LIMIT 1) f ON true
  GROUP BY m.BATCH_ID, m.MOMENT)
SELECT BATCH_ID, RELEASED_AT, FAILED_TESTS_THEN, FAILED_TESTS_NOW, IOT_VIOLATIONS_THEN, IOT_VIOLATIONS_NOW,
       CRITICAL_DEVIATIONS_THEN, CRITICAL_DEVIATIONS_NOW,
       FAILED_TESTS_NOW > FAILED_TESTS_THEN OR IOT_VIOLATIONS_NOW > IOT_VIOLATIONS_THEN
         OR CRITICAL_DEVIATIONS_NOW > CRITICAL_DEVIATIONS_THEN AS LOOKS_WORSE
FROM (
  SELECT r.BATCH_ID, r.RELEASED_AT,
    coalesce((SELECT N FROM tests x WHERE x.BATCH_ID = r.BATCH_ID AND x.MOMENT = 'THEN'), 0) AS FAILED_TESTS_THEN,
    coalesce((SELECT N FROM tests x WHERE x.BATCH_ID = r.BATCH_ID AND x.MOMENT = 'NOW'), 0) AS FAILED_TESTS_NOW,
    coalesce((SELECT N FROM readings x WHERE x.BATCH_ID = r.BATCH_ID AND x.MOMENT = 'THEN'), 0) AS IOT_VIOLATIONS_THEN,
    coalesce((SELECT N FROM readings x WHERE x.BATCH_ID = r.BATCH_ID AND x.MOMENT = 'NOW'), 0) AS IOT_VIOLATIONS_NOW,
    coalesce((SELECT N FROM devs x WHERE x.BATCH_ID = r.BATCH_ID AND x.MOMENT = 'THEN'), 0) AS CRITICAL_DEVIATIONS_THEN,
    coalesce((SELECT N FROM devs x WHERE x.BATCH_ID = r.BATCH_ID AND x.MOMENT = 'NOW'), 0) AS CRITICAL_DEVIATIONS_NOW
  FROM released r)
