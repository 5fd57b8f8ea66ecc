"""Per-batch feature jobs: laboratory, sensor, deviation, duration, time and
delivery aggregates, and their assembly into the quality-feature and
model-input tables.

Every job follows the same shape: prune the feed to the needed columns,
collapse re-sent records to their latest copy (one keyed aggregation), reduce
to one row per batch with conditional aggregates (partial aggregation before
the shuffle), and only then join the small per-batch results on BATCH_ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.columns import (count_where, duration_hours, flag,
                                          round_half_up, safe_div)
from qualivault.operators.dedupe import distinct_by, latest_per_key
from qualivault.sources.feeds import Feeds

FAIL_STATES = ["FAIL", "OOS"]
NO_BATCH = "NO_BATCH_AVAILABLE"


# --------------------------------------------------------------------------
# current records
# --------------------------------------------------------------------------

def current_batch_rows(feeds: Feeds) -> DataFrame:
    """Latest delivered record of every batch (latest load, then latest update)."""
    return latest_per_key(feeds.batch_master, ["BATCH_ID"], ["_RAW_LOAD_TS", "UPDATED_AT"])


def batch_ids(feeds: Feeds) -> DataFrame:
    """Distinct non-null batch ids of the batch master."""
    return feeds.batch_master.select("BATCH_ID").where(F.col("BATCH_ID").isNotNull()).distinct()


def current_tests(feeds: Feeds, columns) -> DataFrame:
    """Each TEST_ID once: its latest-loaded copy."""
    return latest_per_key(feeds.lab_tests, ["TEST_ID"], ["_RAW_LOAD_TS"], columns)


def current_readings(feeds: Feeds, columns) -> DataFrame:
    """Each READING_ID once: its latest-ingested copy."""
    return latest_per_key(feeds.sensor_readings, ["READING_ID"],
                          ["INGESTED_AT", "_RAW_LOAD_TS"], columns)


def current_deviations(feeds: Feeds, columns) -> DataFrame:
    """Each DEVIATION_ID once: its latest-loaded copy."""
    return latest_per_key(feeds.deviations, ["DEVIATION_ID"], ["_RAW_LOAD_TS"], columns)


def deliveries(feeds: Feeds, columns) -> DataFrame:
    """Deliveries carrying a real batch id, each delivered record once."""
    df = feeds.batch_fulfillment.where(
        F.col("BATCH_ID").isNotNull() & (F.col("BATCH_ID") != F.lit(NO_BATCH)))
    return distinct_by(df, ["FULFILLMENT_ID"], columns)


def _only_batches(per_batch: DataFrame, feeds: Feeds, ids: DataFrame | None = None) -> DataFrame:
    return per_batch.join(ids if ids is not None else batch_ids(feeds), "BATCH_ID", "left_semi")


# --------------------------------------------------------------------------
# laboratory
# --------------------------------------------------------------------------

LAB_COLUMNS = ["BATCH_ID", "TOTAL_TESTS", "FAILED_TESTS", "OOS_COUNT", "BORDERLINE_COUNT",
               "PASSED_TESTS", "STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG", "POTENCY_FAIL_FLAG",
               "AVG_SPEC_DISTANCE_NORMALIZED"]


def lab_aggregates(feeds: Feeds) -> DataFrame:
    """Per batch id of the lab feed (known batch or not): test counts by status,
    failure flags, normalised spec distance and repeated tests, from one pass."""
    tests = current_tests(feeds, ["BATCH_ID", "TEST_NAME", "RESULT_STATUS", "TEST_RESULT",
                                  "SPEC_MIN", "SPEC_MAX", "REPEAT_TEST_FLAG"])
    status = F.col("RESULT_STATUS")
    name = F.upper(F.col("TEST_NAME"))
    failed = status.isin(*FAIL_STATES)
    half = (F.col("SPEC_MAX") - F.col("SPEC_MIN")) / 2
    mid = (F.col("SPEC_MIN") + F.col("SPEC_MAX")) / 2
    distance = (F.when(F.coalesce(half <= 0, F.lit(True)), F.lit(0.0))
                .otherwise(F.abs(F.col("TEST_RESULT") - mid) / half))
    return tests.where(F.col("BATCH_ID").isNotNull()).groupBy("BATCH_ID").agg(
        F.count(F.lit(1)).alias("TOTAL_TESTS"),
        count_where(status == "FAIL").alias("FAILED_TESTS"),
        count_where(status == "OOS").alias("OOS_COUNT"),
        count_where(status == "BORDERLINE").alias("BORDERLINE_COUNT"),
        count_where(status == "PASS").alias("PASSED_TESTS"),
        F.max(flag(name.contains("STERILITY") & failed)).alias("STERILITY_FAIL_FLAG"),
        F.max(flag(name.contains("ENDOTOXIN") & failed)).alias("ENDOTOXIN_FAIL_FLAG"),
        F.max(flag(name.contains("POTENCY") & failed)).alias("POTENCY_FAIL_FLAG"),
        F.avg(distance).alias("AVG_SPEC_DISTANCE_NORMALIZED"),
        count_where(F.upper(F.trim(F.col("REPEAT_TEST_FLAG"))) == "TRUE").alias("REPEAT_TEST_COUNT"),
    )


def lab_features(feeds: Feeds, ids: DataFrame | None = None) -> DataFrame:
    """Test counts by status, failure flags and normalised spec distance per batch."""
    return _only_batches(lab_aggregates(feeds), feeds, ids).select(*LAB_COLUMNS)


def repeat_test_counts(feeds: Feeds) -> DataFrame:
    """Repeated tests (flag trimmed and upper-cased equals TRUE) per batch id."""
    return lab_aggregates(feeds).select("BATCH_ID", "REPEAT_TEST_COUNT")


# --------------------------------------------------------------------------
# sensors
# --------------------------------------------------------------------------

def reading_facts() -> list[F.Column]:
    """What one reading adds to its batch: temperature, deviation from the middle of its range, violations by kind."""
    stype = F.upper(F.col("SENSOR_TYPE"))
    violation = F.coalesce(F.upper(F.col("IS_OUT_OF_RANGE")) == "TRUE", F.lit(False))
    is_temp = stype == "TEMP"
    temp_violation = is_temp & violation
    mid = (F.col("THRESHOLD_MIN") + F.col("THRESHOLD_MAX")) / 2
    ranged = F.coalesce(F.col("THRESHOLD_MAX") > F.col("THRESHOLD_MIN"), F.lit(False))
    deviation = (F.when(temp_violation & ranged, F.abs(F.col("SENSOR_VALUE") - mid))
                 .otherwise(F.lit(0.0)))
    kinds = {"TEMP_VIOLATIONS": temp_violation, "HUMIDITY_VIOLATIONS": (stype == "HUMIDITY") & violation,
             "PRESSURE_VIOLATIONS": (stype == "PRESSURE") & violation, "VIOLATIONS": violation}
    return [F.when(is_temp, F.col("SENSOR_VALUE")).alias("TEMP_VALUE"), deviation.alias("TEMP_DEVIATION"),
            *[F.coalesce(found, F.lit(False)).alias(name) for name, found in kinds.items()]]


def sensor_reading_aggregates(readings: DataFrame) -> DataFrame:
    """Per-batch sensor statistics from one-copy-per-reading rows."""
    return readings.where(F.col("BATCH_ID").isNotNull()).select("BATCH_ID", *reading_facts()).groupBy("BATCH_ID").agg(
        F.avg("TEMP_VALUE").alias("TEMP_AVG"),
        F.stddev_samp("TEMP_VALUE").alias("TEMP_STDDEV"),
        count_where("TEMP_VIOLATIONS").alias("TEMP_VIOLATION_COUNT"),
        F.avg("TEMP_DEVIATION").alias("AVG_TEMP_DEVIATION_C"),
        (count_where("TEMP_VIOLATIONS") * 5).alias("TEMP_MAX_EXCURSION_MINS"),
        count_where("HUMIDITY_VIOLATIONS").alias("HUMIDITY_VIOLATION_COUNT"),
        count_where("PRESSURE_VIOLATIONS").alias("PRESSURE_VIOLATION_COUNT"),
        count_where("VIOLATIONS").alias("TOTAL_IOT_VIOLATIONS"),
        F.count(F.lit(1)).alias("TOTAL_SENSOR_READINGS"),
    )


SENSOR_COLUMNS = ["BATCH_ID", "SENSOR_TYPE", "SENSOR_VALUE", "THRESHOLD_MIN",
                  "THRESHOLD_MAX", "IS_OUT_OF_RANGE"]


def sensor_features(feeds: Feeds, ids: DataFrame | None = None) -> DataFrame:
    """Temperature statistics and violation counts per batch."""
    readings = current_readings(feeds, SENSOR_COLUMNS)
    return _only_batches(sensor_reading_aggregates(readings), feeds, ids)


# --------------------------------------------------------------------------
# deviations
# --------------------------------------------------------------------------

def deviation_features(feeds: Feeds, ids: DataFrame | None = None) -> DataFrame:
    """Deviation counts by severity and type and a severity-weighted score per batch."""
    return _only_batches(_deviation_aggregates(feeds), feeds, ids)


def _deviation_aggregates(feeds: Feeds) -> DataFrame:
    devs = current_deviations(feeds, ["BATCH_ID", "SEVERITY", "DEVIATION_TYPE"])
    sev = F.upper(F.col("SEVERITY"))
    dtype = F.upper(F.col("DEVIATION_TYPE"))

    def has(word):
        return F.coalesce(dtype.contains(word), F.lit(False))

    weight = (F.when(sev == "CRITICAL", F.lit(3)).when(sev == "HIGH", F.lit(2))
              .otherwise(F.lit(1)))
    agg = devs.where(F.col("BATCH_ID").isNotNull()).groupBy("BATCH_ID").agg(
        F.count(F.lit(1)).alias("TOTAL_DEVIATIONS"),
        count_where(sev == "CRITICAL").alias("CRITICAL_DEVIATION_COUNT"),
        count_where(sev == "HIGH").alias("HIGH_DEVIATION_COUNT"),
        count_where(sev.isin("MEDIUM", "LOW")).alias("LOW_MED_DEVIATION_COUNT"),
        F.sum(weight).cast("bigint").alias("WEIGHTED_DEVIATION_SCORE"),
        count_where(has("PROCESS")).alias("PROCESS_DEVIATION_COUNT"),
        count_where(has("EQUIPMENT")).alias("EQUIPMENT_DEVIATION_COUNT"),
        count_where(has("HUMAN") | has("OPERATOR")).alias("HUMAN_DEVIATION_COUNT"),
        count_where(has("ENVIRONMENT")).alias("ENV_DEVIATION_COUNT"),
    )
    return agg


# --------------------------------------------------------------------------
# duration and time of day
# --------------------------------------------------------------------------

FEATURE_DEFAULT_HOURS = 8


def batch_duration_hours(feeds: Feeds, current: DataFrame | None = None) -> DataFrame:
    """Duration in hour boundaries (8 when unknown) and descriptive attributes."""
    cur = current if current is not None else current_batch_rows(feeds)
    return cur.select(
        "BATCH_ID",
        duration_hours("START_TIME", "END_TIME", FEATURE_DEFAULT_HOURS).alias("BATCH_DURATION_HOURS"),
        "PRODUCT_TYPE", "PRODUCT_NAME", "BATCH_SIZE", "PROCESS_STAGE", "PLANT_ID", "LINE_ID")


def size_bucket(size) -> F.Column:
    s = F.col(size) if isinstance(size, str) else size
    return (F.when(s < 100, "SMALL").when(s < 500, "MEDIUM").when(s < 1000, "LARGE")
            .otherwise("XLARGE"))


def duration_bucket(hours) -> F.Column:
    h = F.col(hours) if isinstance(hours, str) else hours
    return (F.when(h < 4, "SHORT").when(h < 10, "NORMAL").when(h < 16, "LONG")
            .otherwise("EXTENDED"))


def start_time_columns(start="START_TIME") -> list:
    hour = F.hour(F.col(start))
    dow = F.dayofweek(F.col(start)) - 1  # 0 = Sunday .. 6 = Saturday
    return [
        hour.alias("START_HOUR"),
        dow.alias("DAY_OF_WEEK"),
        flag(dow.isin(6, 7)).alias("IS_WEEKEND"),  # 7 never occurs: Saturday only
        flag((hour >= 22) | (hour < 6)).alias("IS_NIGHT_SHIFT"),
    ]


def temporal_buckets(feeds: Feeds, current: DataFrame | None = None) -> DataFrame:
    """Start-time features plus size and duration buckets from the current record."""
    cur = current if current is not None else current_batch_rows(feeds)
    hours = duration_hours("START_TIME", "END_TIME", FEATURE_DEFAULT_HOURS)
    return cur.select("BATCH_ID", *start_time_columns(),
                      size_bucket("BATCH_SIZE").alias("BATCH_SIZE_BUCKET"),
                      duration_bucket(hours).alias("DURATION_BUCKET"))


# --------------------------------------------------------------------------
# quality feature assembly
# --------------------------------------------------------------------------

LAB_COUNTS = ["TOTAL_TESTS", "FAILED_TESTS", "OOS_COUNT", "BORDERLINE_COUNT", "PASSED_TESTS",
              "STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG", "POTENCY_FAIL_FLAG"]
SENSOR_COUNTS = ["TEMP_VIOLATION_COUNT", "TEMP_MAX_EXCURSION_MINS", "HUMIDITY_VIOLATION_COUNT",
                 "PRESSURE_VIOLATION_COUNT", "TOTAL_IOT_VIOLATIONS"]
DEVIATION_COUNTS = ["TOTAL_DEVIATIONS", "CRITICAL_DEVIATION_COUNT", "HIGH_DEVIATION_COUNT",
                    "LOW_MED_DEVIATION_COUNT", "WEIGHTED_DEVIATION_SCORE",
                    "PROCESS_DEVIATION_COUNT", "EQUIPMENT_DEVIATION_COUNT",
                    "HUMAN_DEVIATION_COUNT", "ENV_DEVIATION_COUNT"]

QUALITY_COLUMNS = [
    "BATCH_ID", "PRODUCT_TYPE", "BATCH_DURATION_HOURS", "PASS_RATE_PCT", "OOS_RATE_PCT",
    "FAIL_RATE_PCT", "STERILITY_X_ENDOTOXIN", "IOT_VIOLATION_DENSITY", "TEMP_X_DURATION",
    "DEVIATION_DENSITY", "CRITICAL_DEV_RATE", "TEMP_X_CRITICAL_DEV", "PROCESS_VARIANCE",
    "TOTAL_SENSOR_READINGS", "REPEAT_TEST_COUNT"]


def quality_feature_table(feeds: Feeds, current: DataFrame | None = None, sensors: DataFrame | None = None) -> DataFrame:
    """The full quality-feature row per batch: component counts plus derived rates.

    One row per batch of the batch master; missing counts and flags are 0,
    missing reading totals 1.  ``sensors`` has the sensor aggregates, if they are known.
    """
    cur = current if current is not None else current_batch_rows(feeds)
    base = batch_duration_hours(feeds, cur)
    if sensors is None:
        sensors = sensor_reading_aggregates(current_readings(feeds, SENSOR_COLUMNS))
    # left joins onto the batches keep only known batch ids, so the per-feed
    # aggregates need no separate batch filter here
    df = (base.join(lab_aggregates(feeds), "BATCH_ID", "left")
          .join(sensors, "BATCH_ID", "left")
          .join(_deviation_aggregates(feeds), "BATCH_ID", "left"))
    zero_fill = {c: 0 for c in LAB_COUNTS + SENSOR_COUNTS + DEVIATION_COUNTS + ["REPEAT_TEST_COUNT"]}
    df = df.fillna(zero_fill).fillna({"TOTAL_SENSOR_READINGS": 1})
    hours = F.col("BATCH_DURATION_HOURS")
    tests = F.col("TOTAL_TESTS")
    return df.select(
        "BATCH_ID", "PRODUCT_TYPE", "PRODUCT_NAME", "BATCH_SIZE", "PROCESS_STAGE", "PLANT_ID",
        "LINE_ID", "BATCH_DURATION_HOURS",
        *LAB_COUNTS, "AVG_SPEC_DISTANCE_NORMALIZED", "REPEAT_TEST_COUNT",
        round_half_up(safe_div(F.col("PASSED_TESTS") * 100, tests), 2).alias("PASS_RATE_PCT"),
        round_half_up(safe_div("OOS_COUNT", tests), 4).alias("OOS_RATE_PCT"),
        round_half_up(safe_div("FAILED_TESTS", tests), 4).alias("FAIL_RATE_PCT"),
        (F.col("STERILITY_FAIL_FLAG") * F.col("ENDOTOXIN_FAIL_FLAG")).cast("int")
        .alias("STERILITY_X_ENDOTOXIN"),
        "TEMP_AVG", "TEMP_STDDEV", "AVG_TEMP_DEVIATION_C", *SENSOR_COUNTS,
        "TOTAL_SENSOR_READINGS",
        round_half_up(safe_div("TOTAL_IOT_VIOLATIONS", "TOTAL_SENSOR_READINGS"), 4)
        .alias("IOT_VIOLATION_DENSITY"),
        round_half_up(F.col("TEMP_VIOLATION_COUNT").cast("double") * hours, 2)
        .alias("TEMP_X_DURATION"),
        *DEVIATION_COUNTS,
        round_half_up(safe_div("TOTAL_DEVIATIONS", hours), 4).alias("DEVIATION_DENSITY"),
        round_half_up(safe_div("CRITICAL_DEVIATION_COUNT", "TOTAL_DEVIATIONS"), 4)
        .alias("CRITICAL_DEV_RATE"),
        (F.col("TEMP_VIOLATION_COUNT") * F.col("CRITICAL_DEVIATION_COUNT")).cast("bigint")
        .alias("TEMP_X_CRITICAL_DEV"),
        round_half_up(safe_div(F.coalesce(F.col("TEMP_STDDEV"), F.lit(0.0)),
                               F.abs(F.coalesce(F.col("TEMP_AVG"), F.lit(1.0)))), 4)
        .alias("PROCESS_VARIANCE"),
    )


def quality_features(feeds: Feeds) -> DataFrame:
    return quality_feature_table(feeds).select(*QUALITY_COLUMNS)


# --------------------------------------------------------------------------
# model input
# --------------------------------------------------------------------------

CATEGORICAL_FEATURES = ["PRODUCT_TYPE", "BATCH_SIZE_BUCKET", "DURATION_BUCKET", "PLANT_ID"]
NUMERIC_FEATURES = [
    "TOTAL_TESTS", "FAILED_TESTS", "OOS_COUNT", "BORDERLINE_COUNT",
    "PASS_RATE_PCT", "OOS_RATE_PCT", "FAIL_RATE_PCT",
    "STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG", "STERILITY_X_ENDOTOXIN",
    "TEMP_VIOLATION_COUNT", "TEMP_MAX_EXCURSION_MINS", "AVG_TEMP_DEVIATION_C",
    "HUMIDITY_VIOLATION_COUNT", "PRESSURE_VIOLATION_COUNT",
    "TOTAL_IOT_VIOLATIONS", "IOT_VIOLATION_DENSITY", "TEMP_X_DURATION",
    "TOTAL_DEVIATIONS", "CRITICAL_DEVIATION_COUNT", "HIGH_DEVIATION_COUNT",
    "WEIGHTED_DEVIATION_SCORE", "PROCESS_DEVIATION_COUNT",
    "EQUIPMENT_DEVIATION_COUNT", "HUMAN_DEVIATION_COUNT",
    "DEVIATION_DENSITY", "CRITICAL_DEV_RATE", "TEMP_X_CRITICAL_DEV",
    "BATCH_SIZE", "BATCH_DURATION_HOURS", "PROCESS_VARIANCE",
    "BATCH_START_HOUR", "BATCH_START_DOW", "IS_WEEKEND_BATCH", "IS_NIGHT_SHIFT",
]
MODEL_FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES


def ml_input_from(quality: DataFrame, temporal: DataFrame) -> DataFrame:
    t = temporal.select("BATCH_ID", "BATCH_SIZE_BUCKET", "DURATION_BUCKET",
                        F.col("START_HOUR").alias("BATCH_START_HOUR"),
                        F.col("DAY_OF_WEEK").alias("BATCH_START_DOW"),
                        F.col("IS_WEEKEND").alias("IS_WEEKEND_BATCH"), "IS_NIGHT_SHIFT")
    df = quality.join(t, "BATCH_ID", "left")
    return df.select("BATCH_ID", "PROCESS_STAGE", *CATEGORICAL_FEATURES,
                     *[c for c in NUMERIC_FEATURES])


def ml_input_features(feeds: Feeds) -> DataFrame:
    """The 39 model features per batch (4 text, 35 numeric) plus BATCH_ID and PLANT_ID."""
    cur = current_batch_rows(feeds)
    return ml_input_from(quality_feature_table(feeds, cur), temporal_buckets(feeds, cur))


# --------------------------------------------------------------------------
# deliveries
# --------------------------------------------------------------------------

def delivery_metrics(feeds: Feeds) -> DataFrame:
    """Delivery counts and on-time rate per delivered batch id."""
    d = deliveries(feeds, ["BATCH_ID", "DELIVERY_STATUS"])
    s = F.coalesce(F.upper(F.col("DELIVERY_STATUS")), F.lit(""))
    agg = d.groupBy("BATCH_ID").agg(
        F.count(F.lit(1)).alias("TOTAL_DELIVERIES"),
        count_where(s.isin("ON_TIME", "DELIVERED", "ON TIME")).alias("ON_TIME_COUNT"),
        count_where(s.contains("DELAY")).alias("DELAYED_DELIVERIES"),
        count_where(s.isin("FAILED", "REJECTED", "NOT_DELIVERED")).alias("FAILED_DELIVERIES"),
    )
    return agg.withColumn(
        "ON_TIME_RATE_PCT",
        round_half_up(safe_div(F.col("ON_TIME_COUNT") * 100, "TOTAL_DELIVERIES"), 2))


def ml_enhanced_from(current: DataFrame, metrics: DataFrame) -> DataFrame:
    df = current.select("BATCH_ID", *start_time_columns()).join(metrics, "BATCH_ID", "left")
    return df.select(
        "BATCH_ID", "START_HOUR", "DAY_OF_WEEK", "IS_WEEKEND", "IS_NIGHT_SHIFT",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ["TOTAL_DELIVERIES", "DELAYED_DELIVERIES", "FAILED_DELIVERIES"]],
        "ON_TIME_RATE_PCT")


def ml_enhanced_features(feeds: Feeds) -> DataFrame:
    """Start-time features plus delivery counts (0 when none) and on-time rate."""
    return ml_enhanced_from(current_batch_rows(feeds), delivery_metrics(feeds))
