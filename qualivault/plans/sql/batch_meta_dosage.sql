-- Descriptive batch facts and dosage form.
WITH
cur AS (
    SELECT * FROM batch_master WHERE BATCH_ID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BATCH_ID
                               ORDER BY _RAW_LOAD_TS DESC NULLS LAST, UPDATED_AT DESC NULLS LAST) = 1
)
SELECT BATCH_ID, PRODUCT_ID, coalesce(PRODUCT_NAME, PRODUCT_ID) AS PRODUCT_NAME, PRODUCT_TYPE, BATCH_SIZE,
       PLANNED_RELEASE_DATE AS BATCH_DATE, BATCH_STATUS, PLANT_ID,
       CASE WHEN PRODUCT_TYPE ILIKE '%Oral%' THEN 'Tablet'
            WHEN PRODUCT_TYPE ILIKE '%Injection%' THEN 'Injectable'
            WHEN PRODUCT_TYPE ILIKE '%Vaccine%' THEN 'Vaccine'
            WHEN PRODUCT_TYPE ILIKE '%Topical%' THEN 'Topical'
            WHEN PRODUCT_TYPE ILIKE '%Biologic%' THEN 'Biologic'
            ELSE 'Other' END AS DOSAGE_FORM,
       CAST(NULL AS VARCHAR) AS THERAPEUTIC_AREA
FROM cur
