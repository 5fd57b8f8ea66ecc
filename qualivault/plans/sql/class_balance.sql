-- Batches per release label.
WITH
cur AS (
    SELECT * FROM batch_master WHERE BATCH_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BATCH_ID
                               ORDER BY _RAW_LOAD_TS DESC NULLS LAST, UPDATED_AT DESC NULLS LAST) = 1
)
, l AS (SELECT CASE WHEN BATCH_STATUS = 'RELEASED' THEN 0 ELSE 1 END AS LABEL FROM cur)
SELECT CAST(LABEL AS INTEGER) AS LABEL, count(*) AS BATCHES, count(*) * 1.0 / (SELECT count(*) FROM l) AS SHARE
FROM l GROUP BY LABEL
