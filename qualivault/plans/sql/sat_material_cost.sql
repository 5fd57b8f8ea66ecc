-- Material-cost satellite.
SELECT DISTINCT MATERIAL_ID, BATCH_ID, MATERIAL_CATEGORY, _RAW_LOAD_TS AS LOAD_DATE, QUANTITY,
       TOTAL_COST AS TOTAL_MATERIAL_COST,
       CASE WHEN QUANTITY IS NULL OR QUANTITY = 0 THEN NULL ELSE TOTAL_COST / QUANTITY END AS COST_PER_UNIT
FROM material_purchases WHERE BATCH_ID IS NOT NULL
