-- Repeated tests per batch id.
WITH
tests AS (
    SELECT * FROM lab_tests
    QUALIFY row_number() OVER (PARTITION BY TEST_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
),
rep AS (
    SELECT BATCH_ID, count(*) FILTER (WHERE upper(trim(REPEAT_TEST_FLAG)) = 'TRUE') AS REPEAT_TEST_COUNT
    FROM tests WHERE BATCH_ID IS NOT NULL GROUP BY BATCH_ID
)
SELECT * FROM rep
