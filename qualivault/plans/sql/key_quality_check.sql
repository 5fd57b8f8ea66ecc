-- Record-id quality per feed.
SELECT 'batch_master' AS FEED, count(*) AS ROWS,
       count(*) FILTER (WHERE BATCH_ID IS NULL OR trim(BATCH_ID) = '') AS NULL_KEYS,
       count(DISTINCT BATCH_ID) AS DISTINCT_KEYS,
       (SELECT count(*) FROM (SELECT BATCH_ID FROM batch_master WHERE BATCH_ID IS NOT NULL GROUP BY BATCH_ID HAVING count(*) > 1)) AS DUPLICATE_KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM batch_master)) AS REPEATED_ROWS
FROM batch_master
UNION ALL
SELECT 'sensor_readings' AS FEED, count(*) AS ROWS,
       count(*) FILTER (WHERE READING_ID IS NULL OR trim(READING_ID) = '') AS NULL_KEYS,
       count(DISTINCT READING_ID) AS DISTINCT_KEYS,
       (SELECT count(*) FROM (SELECT READING_ID FROM sensor_readings WHERE READING_ID IS NOT NULL GROUP BY READING_ID HAVING count(*) > 1)) AS DUPLICATE_KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)) AS REPEATED_ROWS
FROM sensor_readings
UNION ALL
SELECT 'lab_tests' AS FEED, count(*) AS ROWS,
       count(*) FILTER (WHERE TEST_ID IS NULL OR trim(TEST_ID) = '') AS NULL_KEYS,
       count(DISTINCT TEST_ID) AS DISTINCT_KEYS,
       (SELECT count(*) FROM (SELECT TEST_ID FROM lab_tests WHERE TEST_ID IS NOT NULL GROUP BY TEST_ID HAVING count(*) > 1)) AS DUPLICATE_KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lab_tests)) AS REPEATED_ROWS
FROM lab_tests
UNION ALL
SELECT 'deviations' AS FEED, count(*) AS ROWS,
       count(*) FILTER (WHERE DEVIATION_ID IS NULL OR trim(DEVIATION_ID) = '') AS NULL_KEYS,
       count(DISTINCT DEVIATION_ID) AS DISTINCT_KEYS,
       (SELECT count(*) FROM (SELECT DEVIATION_ID FROM deviations WHERE DEVIATION_ID IS NOT NULL GROUP BY DEVIATION_ID HAVING count(*) > 1)) AS DUPLICATE_KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deviations)) AS REPEATED_ROWS
FROM deviations
UNION ALL
SELECT 'audit_trail' AS FEED, count(*) AS ROWS,
       count(*) FILTER (WHERE AUDIT_ID IS NULL OR trim(AUDIT_ID) = '') AS NULL_KEYS,
       count(DISTINCT AUDIT_ID) AS DISTINCT_KEYS,
       (SELECT count(*) FROM (SELECT AUDIT_ID FROM audit_trail WHERE AUDIT_ID IS NOT NULL GROUP BY AUDIT_ID HAVING count(*) > 1)) AS DUPLICATE_KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM audit_trail)) AS REPEATED_ROWS
FROM audit_trail
UNION ALL
SELECT 'customer_agreements' AS FEED, count(*) AS ROWS,
       count(*) FILTER (WHERE AGREEMENT_ID IS NULL OR trim(AGREEMENT_ID) = '') AS NULL_KEYS,
       count(DISTINCT AGREEMENT_ID) AS DISTINCT_KEYS,
       (SELECT count(*) FROM (SELECT AGREEMENT_ID FROM customer_agreements WHERE AGREEMENT_ID IS NOT NULL GROUP BY AGREEMENT_ID HAVING count(*) > 1)) AS DUPLICATE_KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_agreements)) AS REPEATED_ROWS
FROM customer_agreements
UNION ALL
SELECT 'material_purchases' AS FEED, count(*) AS ROWS,
       count(*) FILTER (WHERE MATERIAL_ID IS NULL OR trim(MATERIAL_ID) = '') AS NULL_KEYS,
       count(DISTINCT MATERIAL_ID) AS DISTINCT_KEYS,
       (SELECT count(*) FROM (SELECT MATERIAL_ID FROM material_purchases WHERE MATERIAL_ID IS NOT NULL GROUP BY MATERIAL_ID HAVING count(*) > 1)) AS DUPLICATE_KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM material_purchases)) AS REPEATED_ROWS
FROM material_purchases
UNION ALL
SELECT 'batch_fulfillment' AS FEED, count(*) AS ROWS,
       count(*) FILTER (WHERE FULFILLMENT_ID IS NULL OR trim(FULFILLMENT_ID) = '') AS NULL_KEYS,
       count(DISTINCT FULFILLMENT_ID) AS DISTINCT_KEYS,
       (SELECT count(*) FROM (SELECT FULFILLMENT_ID FROM batch_fulfillment WHERE FULFILLMENT_ID IS NOT NULL GROUP BY FULFILLMENT_ID HAVING count(*) > 1)) AS DUPLICATE_KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM batch_fulfillment)) AS REPEATED_ROWS
FROM batch_fulfillment
UNION ALL
SELECT 'penalty_rules' AS FEED, count(*) AS ROWS,
       count(*) FILTER (WHERE PENALTY_RULE_ID IS NULL OR trim(PENALTY_RULE_ID) = '') AS NULL_KEYS,
       count(DISTINCT PENALTY_RULE_ID) AS DISTINCT_KEYS,
       (SELECT count(*) FROM (SELECT PENALTY_RULE_ID FROM penalty_rules WHERE PENALTY_RULE_ID IS NOT NULL GROUP BY PENALTY_RULE_ID HAVING count(*) > 1)) AS DUPLICATE_KEYS,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM penalty_rules)) AS REPEATED_ROWS
FROM penalty_rules
