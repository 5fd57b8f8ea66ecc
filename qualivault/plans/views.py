"""Dashboard views and the canned analytical query library over the fact.

Top-N reports sort-and-limit (each partition keeps its own top N before the
merge); numbering happens on the few kept rows.  The full batch list is
numbered by a distributed sort (see ``operators.ranking``), not by a single
global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualivault.functions import decision as D
from qualivault.functions.columns import round_half_up
from qualivault.operators.ranking import number_rows
from qualivault.plans.features import MODEL_FEATURES


def numbered(df: DataFrame, name: str, order: list[Column], n: int | None) -> DataFrame:
    """Sort by ``order`` (a total order), keep ``n`` rows, number them from 1."""
    kept = df.orderBy(*order)
    if n is not None:
        kept = kept.limit(n)
    # the window runs over at most n rows
    return kept.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def list_order() -> list[Column]:
    """Batch-list order: newest release date first, riskiest first, then id."""
    return [F.col("BATCH_DATE").desc_nulls_last(), F.col("FAILURE_PROBABILITY").desc(),
            F.col("BATCH_ID").asc()]


def batch_list_view(fact: DataFrame) -> DataFrame:
    """Every batch with decision, rounded scores, top risk factor and profit, numbered
    newest release date first, riskiest first, then by id."""
    rows = fact.select(
        "BATCH_ID", "BATCH_DATE", "PRODUCT_NAME", "FINAL_DECISION", "ML_ACTION",
        "RULE_OVERRIDE_REASON", round_half_up("FAILURE_PROBABILITY", 4).alias("FAILURE_PROBABILITY"),
        round_half_up("RELEASE_SCORE", 4).alias("RELEASE_SCORE"), "OVERALL_RISK_SCORE",
        F.col("RISK_TAG_1").alias("TOP_RISK_FACTOR_1"), "FINAL_PROFIT")
    out = number_rows(rows, list_order(), "LIST_POSITION")
    return out.select(
        "LIST_POSITION", "BATCH_ID", "BATCH_DATE", "PRODUCT_NAME", "FINAL_DECISION", "ML_ACTION",
        "RULE_OVERRIDE_REASON", "FAILURE_PROBABILITY", "RELEASE_SCORE", "OVERALL_RISK_SCORE",
        "TOP_RISK_FACTOR_1", "FINAL_PROFIT")


def batch_list_filtered(fact: DataFrame, decision: str | None, product_type: str | None,
                        n: int = 100) -> DataFrame:
    """First ``n`` rows of the batch list for a decision and product type (None = any)."""
    df = fact
    if decision is not None:
        df = df.where(F.col("FINAL_DECISION") == decision)
    if product_type is not None:
        df = df.where(F.col("PRODUCT_TYPE") == product_type)
    df = df.select("BATCH_ID", "BATCH_DATE", "PRODUCT_TYPE", "FINAL_DECISION",
                   round_half_up("FAILURE_PROBABILITY", 4).alias("FAILURE_PROBABILITY"))
    out = numbered(df, "FILTER_POSITION", list_order(), n)
    return out.select("FILTER_POSITION", "BATCH_ID", "PRODUCT_TYPE", "FINAL_DECISION",
                      "FAILURE_PROBABILITY")


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One-row KPI strip over all fact rows."""
    d = F.col("FINAL_DECISION")

    def n(value):
        return F.count(F.when(d == value, 1))

    agg = fact.agg(
        F.count(F.lit(1)).alias("TOTAL_BATCHES"),
        n("RELEASE").alias("RELEASE_READY"), n("REJECT").alias("REJECTED"),
        n("HOLD").alias("ON_HOLD"), n("RETEST").alias("RETEST_REQUIRED"),
        F.count("RULE_OVERRIDE_REASON").alias("ML_OVERRIDES"),
        round_half_up(F.sum("TOTAL_COMMITTED_REVENUE"), 2).alias("TOTAL_REVENUE"),
        round_half_up(F.sum("TOTAL_MATERIAL_COST"), 2).alias("TOTAL_MATERIAL_COST"),
        round_half_up(F.sum("FINAL_REVENUE"), 2).alias("NET_REALISED_REVENUE"),
        round_half_up(F.sum("FINAL_PROFIT"), 2).alias("NET_PROFIT"),
        round_half_up(F.sum("PENALTY_APPLIED"), 2).alias("TOTAL_PENALTY"),
        round_half_up(F.sum("TOTAL_PENALTY_EXPOSURE"), 2).alias("TOTAL_PENALTY_EXPOSURE"),
        round_half_up(F.try_divide(n("RELEASE") * 100.0, F.nullif(F.count(F.lit(1)), F.lit(0))), 1)
        .alias("BATCH_PASS_RATE_PCT"),
        round_half_up(F.avg("FAILURE_PROBABILITY") * 100, 1).alias("AVG_FAILURE_PROBABILITY_PCT"),
        round_half_up(F.avg("RELEASE_SCORE") * 100, 1).alias("AVG_RELEASE_SCORE_PCT"))
    return agg


SIMULATION_MUTABLE = ["TEMP_VIOLATION_COUNT", "HUMIDITY_VIOLATION_COUNT", "PRESSURE_VIOLATION_COUNT",
                      "FAILED_TESTS", "OOS_COUNT", "BORDERLINE_COUNT", "PASS_RATE_PCT",
                      "CRITICAL_DEVIATION_COUNT", "HIGH_DEVIATION_COUNT", "PROCESS_VARIANCE"]


# Outcomes that a simulation is compared with, and features that follow from the ten inputs.
SIMULATION_OUTCOMES = ["ML_ACTION", "FINAL_DECISION", "FAILURE_PROBABILITY", "FINAL_PROFIT"]
SIMULATION_DERIVED = ["TOTAL_IOT_VIOLATIONS", "TEMP_MAX_EXCURSION_MINS", "IOT_VIOLATION_DENSITY",
                      "TEMP_X_DURATION", "OOS_RATE_PCT", "FAIL_RATE_PCT", "TOTAL_DEVIATIONS",
                      "WEIGHTED_DEVIATION_SCORE", "DEVIATION_DENSITY", "CRITICAL_DEV_RATE",
                      "TEMP_X_CRITICAL_DEV"]


def simulation_base(fact: DataFrame, ml_input: DataFrame) -> DataFrame:
    """Per batch: what a simulation starts from.

    The batch's outcomes as ``ORIG_`` columns, the ten inputs that can be changed,
    the model's other inputs (fixed, then those derived from the ten), and whether
    its revenue is known from agreements or estimated.
    """
    fixed = [f for f in MODEL_FEATURES if f not in SIMULATION_MUTABLE + SIMULATION_DERIVED]
    known = F.when(F.col("TOTAL_COMMITTED_REVENUE") > 0, "ACTUAL").otherwise("ESTIMATED")
    outcomes = fact.select("BATCH_ID", *[F.col(c).alias(f"ORIG_{c}") for c in SIMULATION_OUTCOMES],
                           known.alias("REVENUE_DATA_QUALITY"))
    inputs = ml_input.select("BATCH_ID", *SIMULATION_MUTABLE, *fixed, *SIMULATION_DERIVED)
    return outcomes.join(inputs, "BATCH_ID")


def risk_bands(predictions: DataFrame, quality: DataFrame) -> DataFrame:
    df = predictions.select("BATCH_ID", "FAILURE_PROBABILITY").join(
        quality.select("BATCH_ID", "CRITICAL_DEVIATION_COUNT", "HIGH_DEVIATION_COUNT",
                       "TOTAL_DEVIATIONS"), "BATCH_ID", "left")
    other = F.greatest(F.coalesce(F.col("TOTAL_DEVIATIONS"), F.lit(0))
                       - F.coalesce(F.col("CRITICAL_DEVIATION_COUNT"), F.lit(0))
                       - F.coalesce(F.col("HIGH_DEVIATION_COUNT"), F.lit(0)), F.lit(0))
    return df.select("BATCH_ID", D.risk_band("FAILURE_PROBABILITY").alias("RISK_BAND"),
                     D.detail_risk_band("FAILURE_PROBABILITY", "CRITICAL_DEVIATION_COUNT")
                     .alias("DETAIL_RISK_BAND"), other.cast("bigint").alias("OTHER_DEVIATIONS"))


def violation_share(quality: DataFrame) -> DataFrame:
    """Whole-percent shares of the four main risk contributors (halves to even)."""
    parts = {"TEMP_SHARE_PCT": "TEMP_VIOLATION_COUNT", "TESTS_SHARE_PCT": "FAILED_TESTS",
             "CRITICAL_SHARE_PCT": "CRITICAL_DEVIATION_COUNT",
             "HUMIDITY_SHARE_PCT": "HUMIDITY_VIOLATION_COUNT"}
    total = None
    for c in parts.values():
        total = F.col(c) if total is None else total + F.col(c)
    s = F.greatest(total, F.lit(1)).cast("double")
    return quality.select("BATCH_ID", *[
        F.bround(F.col(c).cast("double") * 100 / s, 0).cast("int").alias(name)
        for name, c in parts.items()])


DRILLDOWN_COLUMNS = ["BATCH_ID", "PRODUCT_NAME", "DOSAGE_FORM", "FINAL_DECISION",
                     "RULE_OVERRIDE_REASON", "FAILURE_PROBABILITY", "RISK_TAG_1", "RISK_TAG_2",
                     "RISK_TAG_3", "DEVIATION_1_NAME", "TOTAL_COMMITTED_REVENUE", "FINAL_PROFIT"]


def batch_drilldown(fact: DataFrame, batch_id: str) -> DataFrame:
    return fact.where(F.col("BATCH_ID") == F.lit(batch_id)).select(*DRILLDOWN_COLUMNS)


def batch_improvement_lookup(fact: DataFrame, violations: DataFrame, batch_id: str) -> DataFrame:
    """The batch's decision facts with each violated rule, most severe category first."""
    b = fact.where(F.col("BATCH_ID") == F.lit(batch_id)).select(
        "BATCH_ID", "FINAL_DECISION", "FAILURE_PROBABILITY")
    v = violations.where(F.col("BATCH_ID") == F.lit(batch_id)).select(
        "BATCH_ID", "PENALTY_RULE_ID", "VIOLATION_CATEGORY", "CFR_REFERENCE",
        "ESTIMATED_PENALTY_USD")
    df = b.join(v, "BATCH_ID", "left")
    w = Window.partitionBy("BATCH_ID").orderBy(F.col("VIOLATION_CATEGORY").asc_nulls_last(),
                                               F.col("PENALTY_RULE_ID").asc_nulls_last())
    return df.select(F.row_number().over(w).cast("int").alias("ROW_NO"), "BATCH_ID",
                     "FINAL_DECISION", "FAILURE_PROBABILITY", "PENALTY_RULE_ID",
                     "VIOLATION_CATEGORY", "CFR_REFERENCE", "ESTIMATED_PENALTY_USD")


def failed_batches_top10(fact: DataFrame) -> DataFrame:
    df = fact.where(F.col("FINAL_DECISION").isin("REJECT", "HOLD"))
    out = numbered(df, "RANK_NO", [F.col("FAILURE_PROBABILITY").desc(), F.col("BATCH_ID")], 10)
    return out.select("RANK_NO", "BATCH_ID", "PRODUCT_TYPE", "FINAL_DECISION",
                      "FAILURE_PROBABILITY", "RULE_OVERRIDE_REASON")


def high_risk_top10(fact: DataFrame) -> DataFrame:
    df = fact.where((F.col("OVERALL_RISK_SCORE") > 0.6) | (F.col("FAILURE_PROBABILITY") > 0.65))
    out = numbered(df, "RANK_NO", [F.col("FAILURE_PROBABILITY").desc(), F.col("BATCH_ID")], 10)
    return out.select("RANK_NO", "BATCH_ID", "FAILURE_PROBABILITY", "OVERALL_RISK_SCORE",
                      "FINAL_DECISION")


def released_top10(fact: DataFrame) -> DataFrame:
    df = fact.where(F.col("FINAL_DECISION") == "RELEASE")
    out = numbered(df, "RANK_NO", [F.col("RELEASE_SCORE").desc(), F.col("BATCH_ID")], 10)
    return out.select("RANK_NO", "BATCH_ID", "PRODUCT_TYPE", "RELEASE_SCORE", "FINAL_PROFIT")


def fda_violations_top15(violations: DataFrame) -> DataFrame:
    order = [F.col("VIOLATION_CATEGORY").asc_nulls_last(),
             F.col("ESTIMATED_PENALTY_USD").desc_nulls_last(), F.col("BATCH_ID"),
             F.col("PENALTY_RULE_ID")]
    out = numbered(violations, "RANK_NO", order, 15)
    return out.select("RANK_NO", "BATCH_ID", "PENALTY_RULE_ID", "VIOLATION_CATEGORY",
                      "CFR_REFERENCE", "ESTIMATED_PENALTY_USD")


def financial_summary(fact: DataFrame) -> DataFrame:
    d = F.col("FINAL_DECISION")
    return fact.agg(
        F.sum("TOTAL_COMMITTED_REVENUE").alias("TOTAL_REVENUE"),
        F.sum("TOTAL_PENALTY_EXPOSURE").alias("TOTAL_PENALTY"),
        F.sum(F.when(d == "REJECT", F.col("TOTAL_PENALTY_EXPOSURE")).otherwise(0.0))
        .alias("REJECTED_PENALTY"),
        F.avg("GROSS_MARGIN_PCT").alias("AVG_MARGIN_PCT"),
        F.count(F.lit(1)).alias("TOTAL_BATCHES"),
        F.count(F.when(d == "RELEASE", 1)).alias("RELEASED"),
        F.count(F.when(d == "REJECT", 1)).alias("REJECTED"))


def temperature_top10(quality: DataFrame) -> DataFrame:
    df = quality.select("BATCH_ID", "TEMP_VIOLATION_COUNT", "HUMIDITY_VIOLATION_COUNT",
                        "PRESSURE_VIOLATION_COUNT", "AVG_TEMP_DEVIATION_C")
    out = numbered(df, "RANK_NO", [F.col("TEMP_VIOLATION_COUNT").desc(), F.col("BATCH_ID")], 10)
    return out.select("RANK_NO", "BATCH_ID", "TEMP_VIOLATION_COUNT", "HUMIDITY_VIOLATION_COUNT",
                      "PRESSURE_VIOLATION_COUNT", "AVG_TEMP_DEVIATION_C")


def deviation_top10(quality: DataFrame) -> DataFrame:
    df = quality.select("BATCH_ID", "CRITICAL_DEVIATION_COUNT", "HIGH_DEVIATION_COUNT",
                        "TOTAL_DEVIATIONS", "WEIGHTED_DEVIATION_SCORE")
    out = numbered(df, "RANK_NO", [F.col("CRITICAL_DEVIATION_COUNT").desc(), F.col("BATCH_ID")], 10)
    return out.select("RANK_NO", "BATCH_ID", "CRITICAL_DEVIATION_COUNT", "HIGH_DEVIATION_COUNT",
                      "TOTAL_DEVIATIONS", "WEIGHTED_DEVIATION_SCORE")


def product_type_summary(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("PRODUCT_TYPE").agg(
        F.count(F.lit(1)).alias("BATCH_COUNT"),
        round_half_up(F.avg("FAILURE_PROBABILITY") * 100, 1).alias("AVG_FAIL_PCT"),
        F.count(F.when(F.col("FINAL_DECISION") == "REJECT", 1)).alias("REJECTED"),
        F.sum("TOTAL_COMMITTED_REVENUE").alias("REVENUE"),
        F.sum("TOTAL_PENALTY_EXPOSURE").alias("PENALTY"))
    # one row per product type: the global numbering runs over that small table
    out = numbered(agg, "ROW_NO", [F.col("AVG_FAIL_PCT").desc(),
                                    F.col("PRODUCT_TYPE").asc_nulls_last()], None)
    return out.select("ROW_NO", "PRODUCT_TYPE", "BATCH_COUNT", "AVG_FAIL_PCT", "REJECTED",
                      "REVENUE", "PENALTY")


def product_type_options(current: DataFrame) -> DataFrame:
    agg = current.where(F.col("PRODUCT_TYPE").isNotNull()).groupBy("PRODUCT_TYPE") \
        .agg(F.count(F.lit(1)).alias("BATCHES"))
    out = numbered(agg, "OPTION_NO", [F.col("PRODUCT_TYPE")], None)
    return out.select("OPTION_NO", "PRODUCT_TYPE", "BATCHES")
