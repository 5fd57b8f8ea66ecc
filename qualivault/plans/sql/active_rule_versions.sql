-- Rules in force.
WITH
rule_cur AS (
    SELECT * FROM penalty_rules
    QUALIFY row_number() OVER (PARTITION BY PENALTY_RULE_ID ORDER BY _RAW_LOAD_TS DESC NULLS LAST) = 1
),
active AS (
    SELECT PENALTY_RULE_ID, CFR_REFERENCE, VIOLATION_TYPE, VIOLATION_CATEGORY, APPLICABLE_PRODUCT_TYPE,
           MIN_PENALTY_USD, MAX_PENALTY_USD,
           coalesce(upper(AUTO_BLOCK_RELEASE) = 'TRUE', FALSE) AS AUTO_BLOCK_RELEASE,
           coalesce(upper(MANDATORY_CAPA) = 'TRUE', FALSE) AS MANDATORY_CAPA,
           REGULATORY_HOLD_DAYS
    FROM rule_cur WHERE upper(IS_ACTIVE) = 'TRUE'
)
SELECT * FROM active
