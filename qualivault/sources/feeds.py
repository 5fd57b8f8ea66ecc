"""The nine source feeds: names, record ids and typed column lists.

Each feed arrives as a table whose first column is its record id and whose
last three columns are the load columns ``_RAW_LOAD_TS`` (when the daily load
took the row in), ``_SOURCE_FILE`` and ``_ROW_HASH``.  ``Feeds`` gives lazy,
column-pruned access to them under one folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from qualivault.sources import fs

LOAD_COLUMNS = ["_RAW_LOAD_TS", "_SOURCE_FILE", "_ROW_HASH"]

S, D, TS, DT, I, L = (T.StringType(), T.DoubleType(), T.TimestampNTZType(),
                      T.DateType(), T.IntegerType(), T.LongType())


def _schema(*cols) -> T.StructType:
    fields = [T.StructField(name, dtype, True) for name, dtype in cols]
    fields += [T.StructField("_RAW_LOAD_TS", TS, True),
               T.StructField("_SOURCE_FILE", S, True),
               T.StructField("_ROW_HASH", S, True)]
    return T.StructType(fields)


@dataclass(frozen=True)
class FeedSpec:
    name: str
    schema: T.StructType
    # columns whose equality marks two rows as copies of one delivery
    copy_key: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.schema.fields[0].name


FEED_SPECS: dict[str, FeedSpec] = {spec.name: spec for spec in [
    FeedSpec("batch_master", _schema(
        ("BATCH_ID", S), ("PRODUCT_ID", S), ("PRODUCT_NAME", S), ("PRODUCT_TYPE", S),
        ("PLANT_ID", S), ("LINE_ID", S), ("BATCH_SIZE", T.DecimalType(12, 3)),
        ("BATCH_SIZE_UNIT", S), ("START_TIME", TS), ("END_TIME", TS),
        ("PLANNED_RELEASE_DATE", DT), ("PROCESS_STAGE", S), ("OPERATOR_ID", S),
        ("EQUIPMENT_ID", S), ("BATCH_STATUS", S), ("ERP_ORDER_ID", S),
        ("MES_RECORD_ID", S), ("SCENARIO_PROFILE", S), ("CREATED_AT", TS),
        ("UPDATED_AT", TS)), ("BATCH_ID", "UPDATED_AT")),
    FeedSpec("sensor_readings", _schema(
        ("READING_ID", S), ("SENSOR_ID", S), ("SENSOR_TYPE", S), ("BATCH_ID", S),
        ("LOCATION", S), ("SENSOR_VALUE", D), ("THRESHOLD_MIN", D), ("THRESHOLD_MAX", D),
        ("UNIT", S), ("EVENT_TIMESTAMP", TS), ("IS_OUT_OF_RANGE", S),
        ("CALIBRATION_STATUS", S), ("INGESTED_AT", TS)), ("READING_ID", "INGESTED_AT")),
    FeedSpec("lab_tests", _schema(
        ("TEST_ID", S), ("BATCH_ID", S), ("TEST_NAME", S), ("TEST_METHOD", S),
        ("TEST_CATEGORY", S), ("TEST_RESULT", D), ("RESULT_UNIT", S), ("SPEC_MIN", D),
        ("SPEC_MAX", D), ("RESULT_STATUS", S), ("TEST_TIMESTAMP", TS), ("ANALYST_ID", S),
        ("INSTRUMENT_ID", S), ("REPEAT_TEST_FLAG", S), ("APPROVED_BY", S),
        ("APPROVED_AT", TS), ("LIMS_RECORD_ID", S), ("NOTES", S), ("CREATED_AT", TS)),
        ("TEST_ID", "_RAW_LOAD_TS")),
    FeedSpec("deviations", _schema(
        ("DEVIATION_ID", S), ("BATCH_ID", S), ("DEVIATION_TYPE", S), ("DESCRIPTION", S),
        ("SEVERITY", S), ("DETECTED_STAGE", S), ("REPORTED_BY", S), ("REPORTED_AT", TS),
        ("ROOT_CAUSE", S), ("CORRECTIVE_ACTION", S), ("CAPA_DUE_DATE", DT),
        ("CAPA_STATUS", S), ("APPROVED_BY", S), ("APPROVED_AT", TS),
        ("LINKED_SENSOR_ID", S), ("CREATED_AT", TS)), ("DEVIATION_ID", "_RAW_LOAD_TS")),
    FeedSpec("audit_trail", _schema(
        ("AUDIT_ID", S), ("BATCH_ID", S), ("ACTION_TYPE", S), ("ENTITY_TYPE", S),
        ("ENTITY_ID", S), ("USER_ID", S), ("USER_ROLE", S), ("SYSTEM_SOURCE", S),
        ("FIELD_CHANGED", S), ("OLD_VALUE", S), ("NEW_VALUE", S), ("CHANGE_REASON", S),
        ("ELECTRONIC_SIGNATURE", S), ("IP_ADDRESS", S), ("SESSION_ID", S),
        ("EVENT_TIMESTAMP", TS), ("CREATED_AT", TS)), ("AUDIT_ID",)),
    FeedSpec("customer_agreements", _schema(
        ("AGREEMENT_ID", S), ("CUSTOMER_ID", S), ("CUSTOMER_NAME", S), ("CUSTOMER_TYPE", S),
        ("PRODUCT_ID", S), ("PRODUCT_NAME", S), ("PRODUCT_TYPE", S),
        ("AGREED_QTY", T.DecimalType(18, 2)), ("QTY_UNIT", S), ("UNIT_PRICE", D),
        ("TOTAL_VALUE", D), ("CURRENCY", S), ("CONTRACT_START_DATE", DT),
        ("CONTRACT_END_DATE", DT), ("DELIVERY_DEADLINE", DT), ("DELIVERY_TERMS", S),
        ("PENALTY_CLAUSE", S), ("PENALTY_PCT_PER_DAY", D), ("MAX_PENALTY_PCT", D),
        ("PAYMENT_TERMS", S), ("REGULATORY_MARKET", S), ("FDA_APPROVAL_REQUIRED", S),
        ("STATUS", S), ("CREATED_AT", TS)), ("AGREEMENT_ID", "_RAW_LOAD_TS")),
    FeedSpec("material_purchases", _schema(
        ("MATERIAL_ID", S), ("BATCH_ID", S), ("PRODUCT_ID", S), ("MATERIAL_CATEGORY", S),
        ("MATERIAL_NAME", S), ("QUANTITY", D), ("UNIT", S), ("UNIT_COST", D),
        ("TOTAL_COST", D), ("SUPPLIER_NAME", S), ("PURCHASE_DATE", DT)), ("MATERIAL_ID",)),
    FeedSpec("batch_fulfillment", _schema(
        ("FULFILLMENT_ID", S), ("BATCH_ID", S), ("AGREEMENT_ID", S), ("PRODUCT_ID", S),
        ("FULFILLED_QTY", D), ("FULFILLMENT_DATE", DT), ("DELIVERY_STATUS", S),
        ("DELAY_DAYS", L), ("CREATED_AT", TS)), ("FULFILLMENT_ID",)),
    FeedSpec("penalty_rules", _schema(
        ("PENALTY_RULE_ID", S), ("CFR_REFERENCE", S), ("VIOLATION_TYPE", S),
        ("VIOLATION_CATEGORY", S), ("APPLICABLE_PRODUCT_TYPE", S), ("PENALTY_TYPE", S),
        ("MIN_PENALTY_USD", D), ("MAX_PENALTY_USD", D), ("RECALL_CLASS", S),
        ("BUSINESS_IMPACT", S), ("AUTO_BLOCK_RELEASE", S), ("MANDATORY_CAPA", S),
        ("REGULATORY_HOLD_DAYS", I), ("EFFECTIVE_DATE", DT), ("IS_ACTIVE", S),
        ("CREATED_AT", TS)), ("PENALTY_RULE_ID", "_RAW_LOAD_TS")),
]}

# Request tables that drive the what-if and assistant jobs (not vault feeds).
SCENARIO_TABLE = "whatif_scenarios"
QUESTION_TABLE = "assistant_questions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Feeds:
    """Lazy access to the feed tables stored as ``<folder>/<name>.parquet``.

    Only the DataFrame objects are memoised; Catalyst prunes the columns each
    job touches and pushes its filters into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str, reader=None):
        self.spark = spark
        self.folder = folder
        self._reader = reader or (lambda name: spark.read.parquet(table_path(folder, name)))
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._reader(name)
        return self._cache[name]

    def signature(self, name: str) -> str:
        """Text that changes with the table's files."""
        return fs.signature(self.spark, table_path(self.folder, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
