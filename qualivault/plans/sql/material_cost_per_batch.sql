-- Material cost per batch.
WITH
ids AS (SELECT DISTINCT BATCH_ID FROM batch_master WHERE BATCH_ID IS NOT NULL),
mats AS (
    SELECT * FROM material_purchases
    QUALIFY row_number() OVER (PARTITION BY MATERIAL_ID ORDER BY _RAW_LOAD_TS) = 1
),
mat AS (
    SELECT BATCH_ID, sum(coalesce(TOTAL_COST, 0)) AS TOTAL_MATERIAL_COST, count(*) AS LOTS
    FROM mats WHERE BATCH_ID IN (SELECT BATCH_ID FROM ids) GROUP BY BATCH_ID
)
SELECT * FROM mat
