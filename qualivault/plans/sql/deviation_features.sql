-- Per-batch deviation aggregates.
WITH
ids AS (SELECT DISTINCT BATCH_ID FROM batch_master WHERE BATCH_ID IS NOT NULL),
devs AS (
    SELECT * FROM deviations
    QUALIFY row_number() OVER (PARTITION BY DEVIATION_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
),
dev AS (
    SELECT BATCH_ID,
           count(*) AS TOTAL_DEVIATIONS,
           count(*) FILTER (WHERE upper(SEVERITY) = 'CRITICAL') AS CRITICAL_DEVIATION_COUNT,
           count(*) FILTER (WHERE upper(SEVERITY) = 'HIGH') AS HIGH_DEVIATION_COUNT,
           count(*) FILTER (WHERE upper(SEVERITY) IN ('MEDIUM','LOW')) AS LOW_MED_DEVIATION_COUNT,
           CAST(sum(CASE WHEN upper(SEVERITY) = 'CRITICAL' THEN 3 WHEN upper(SEVERITY) = 'HIGH' THEN 2 ELSE 1 END) AS BIGINT) AS WEIGHTED_DEVIATION_SCORE,
           count(*) FILTER (WHERE coalesce(contains(upper(DEVIATION_TYPE), 'PROCESS'), FALSE)) AS PROCESS_DEVIATION_COUNT,
           count(*) FILTER (WHERE coalesce(contains(upper(DEVIATION_TYPE), 'EQUIPMENT'), FALSE)) AS EQUIPMENT_DEVIATION_COUNT,
           count(*) FILTER (WHERE coalesce(contains(upper(DEVIATION_TYPE), 'HUMAN') OR contains(upper(DEVIATION_TYPE), 'OPERATOR'), FALSE)) AS HUMAN_DEVIATION_COUNT,
           count(*) FILTER (WHERE coalesce(contains(upper(DEVIATION_TYPE), 'ENVIRONMENT'), FALSE)) AS ENV_DEVIATION_COUNT
    FROM devs WHERE BATCH_ID IN (SELECT BATCH_ID FROM ids)
    GROUP BY BATCH_ID
)
SELECT * FROM dev
