"""Regulatory rule engine.

Rules are data (the penalty-rule feed); the triggers that decide which rule a
batch violates are a list of ``(rule id, Column predicate)`` pairs evaluated
once per batch row.  A batch's triggered ids are exploded and matched to the
rules with an equi-join on the rule id; the "every auto-block rule" trigger
uses a shared join key that every auto-block rule also carries.  The rules
side is a small, size-checked broadcast, so the batch side is never
shuffled for the match and no batch-by-rule cross product is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualivault.functions.columns import (count_where, duration_hours, round_half_up,
                                          sha256_hex, text_is_true)
from qualivault.operators.dedupe import latest_per_key
from qualivault.operators.joins import bounded_broadcast
from qualivault.plans.features import current_batch_rows, quality_feature_table
from qualivault.sources.feeds import Feeds

AUTO_BLOCK_KEY = "*AUTO_BLOCK_RELEASE*"


def current_rule_versions(feeds: Feeds) -> DataFrame:
    """Each rule's latest-loaded version, text flags as delivered."""
    return latest_per_key(feeds.penalty_rules, ["PENALTY_RULE_ID"], ["_RAW_LOAD_TS"])


def active_rule_versions(feeds: Feeds) -> DataFrame:
    """Rules in force: current version active (upper-cased IS_ACTIVE = TRUE), flags as booleans."""
    cur = current_rule_versions(feeds)
    return cur.where(F.upper(F.col("IS_ACTIVE")) == "TRUE").select(
        "PENALTY_RULE_ID", "CFR_REFERENCE", "VIOLATION_TYPE", "VIOLATION_CATEGORY",
        "APPLICABLE_PRODUCT_TYPE", "MIN_PENALTY_USD", "MAX_PENALTY_USD",
        text_is_true("AUTO_BLOCK_RELEASE").alias("AUTO_BLOCK_RELEASE"),
        text_is_true("MANDATORY_CAPA").alias("MANDATORY_CAPA"),
        "REGULATORY_HOLD_DAYS")


def _per_hour(count, hours) -> F.Column:
    """count / hours, null when hours are 0 or 1 (such batches never trigger)."""
    h = F.col(hours).cast("double")
    return F.when(h.isin(0.0, 1.0) | h.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.col(count).cast("double") / h)


def feature_triggers() -> list[tuple[str, F.Column]]:
    """Rule triggers evaluated on a quality-feature row."""
    return [
        ("FDA-PEN-001", (F.col("FAILED_TESTS") + F.col("OOS_COUNT")) >= 2),
        ("FDA-PEN-002", _per_hour("TOTAL_IOT_VIOLATIONS", "BATCH_DURATION_HOURS") >= 2),
        ("FDA-PEN-003", F.col("CRITICAL_DEVIATION_COUNT") >= 1),
        ("FDA-PEN-005", F.col("TOTAL_DEVIATIONS") >= 5),
        ("FDA-PEN-009", F.col("ENDOTOXIN_FAIL_FLAG") == 1),
        # blocks every auto-block rule that has no trigger above
        (AUTO_BLOCK_KEY, F.col("STERILITY_FAIL_FLAG") == 1),
    ]


def match_rules(batches: DataFrame, triggers, rules: DataFrame) -> DataFrame:
    """(batch, rule) pairs: exploded triggers equi-joined to product-scoped rules.

    ``batches`` needs BATCH_ID, PRODUCT_TYPE and the trigger inputs; ``rules``
    needs PENALTY_RULE_ID, APPLICABLE_PRODUCT_TYPE and AUTO_BLOCK_RELEASE.
    """
    fired = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule_id))
                      for rule_id, cond in triggers])
    keys = batches.select("BATCH_ID", F.col("PRODUCT_TYPE").alias("_BATCH_TYPE"),
                          F.explode(F.array_compact(fired)).alias("_KEY"))
    by_id = rules.withColumn("_KEY", F.col("PENALTY_RULE_ID"))
    own_trigger = F.col("PENALTY_RULE_ID").isin([rule_id for rule_id, _ in triggers])
    by_block = rules.where(F.col("AUTO_BLOCK_RELEASE") & ~own_trigger).withColumn("_KEY", F.lit(AUTO_BLOCK_KEY))
    keyed = bounded_broadcast(by_id.unionByName(by_block))
    matched = keys.join(keyed, "_KEY").where(
        F.col("APPLICABLE_PRODUCT_TYPE").isNull()
        | (F.col("APPLICABLE_PRODUCT_TYPE") == F.col("_BATCH_TYPE")))
    return matched.drop("_KEY", "_BATCH_TYPE").dropDuplicates(["BATCH_ID", "PENALTY_RULE_ID"])


VIOLATION_COLUMNS = ["BATCH_ID", "PENALTY_RULE_ID", "CFR_REFERENCE", "VIOLATION_TYPE",
                     "VIOLATION_CATEGORY", "AUTO_BLOCK_RELEASE", "MANDATORY_CAPA",
                     "REGULATORY_HOLD_DAYS", "ESTIMATED_PENALTY_USD"]


def rule_violations_from(quality: DataFrame, active: DataFrame) -> DataFrame:
    """Every active, in-scope rule each batch's quality features violate."""
    pairs = match_rules(quality, feature_triggers(), active)
    est = round_half_up((F.col("MIN_PENALTY_USD") + F.col("MAX_PENALTY_USD")) / 2, 2)
    return pairs.select(*VIOLATION_COLUMNS[:-1], est.alias("ESTIMATED_PENALTY_USD"))


def rule_overrides_from(violations: DataFrame) -> DataFrame:
    """Per batch with a violation: override flags, hold days, counts, penalty, worst CFR."""
    cat = F.col("VIOLATION_CATEGORY")
    agg = violations.groupBy("BATCH_ID").agg(
        F.max(F.when(F.col("AUTO_BLOCK_RELEASE"), 1).otherwise(0)).alias("HAS_AUTO_BLOCK_RULE"),
        F.max(F.when(F.col("MANDATORY_CAPA"), 1).otherwise(0)).alias("HAS_MANDATORY_CAPA"),
        F.max(F.coalesce(F.col("REGULATORY_HOLD_DAYS"), F.lit(0))).alias("MAX_HOLD_DAYS"),
        F.count(F.lit(1)).alias("FDA_VIOLATION_COUNT"),
        count_where(cat == "CRITICAL").alias("FDA_CRITICAL_VIOLATIONS"),
        count_where(cat == "MAJOR").alias("FDA_MAJOR_VIOLATIONS"),
        F.sum(F.coalesce(F.col("ESTIMATED_PENALTY_USD"), F.lit(0.0)))
        .alias("TOTAL_ESTIMATED_PENALTY_USD"),
        F.max(F.when(cat == "CRITICAL", F.col("CFR_REFERENCE"))).alias("CRITICAL_CFR_REFERENCE"),
    )
    return agg.withColumn("FDA_CRITICAL_RATE", round_half_up(
        F.col("FDA_CRITICAL_VIOLATIONS") / F.col("FDA_VIOLATION_COUNT"), 4))


# --------------------------------------------------------------------------
# vault-side rule link (raw records, case-sensitive text as stored)
# --------------------------------------------------------------------------

SILVER_DEFAULT_HOURS = 1


def silver_rule_links(feeds: Feeds, sensor_links: DataFrame | None = None) -> DataFrame:
    """Batches linked to the rules their raw lab, sensor and deviation records trigger.

    ``sensor_links`` has each batch's sensors once; without it they come from the readings.
    """
    cur = current_batch_rows(feeds).select(
        "BATCH_ID", "PRODUCT_TYPE",
        duration_hours("START_TIME", "END_TIME", SILVER_DEFAULT_HOURS).alias("_H"))
    failed = F.col("RESULT_STATUS").isin("FAIL", "OOS")
    per_test = feeds.lab_tests.where(F.col("BATCH_ID").isNotNull()) \
        .groupBy("BATCH_ID", "TEST_ID").agg(
            F.max(failed).alias("_F"),
            F.max(failed & (F.col("TEST_NAME") == "Endotoxin Test")).alias("_E"))
    tests = per_test.groupBy("BATCH_ID").agg(count_where(F.col("_F")).alias("_F"),
                                             count_where(F.col("_E")).alias("_E"))
    if sensor_links is None:
        sensor_links = feeds.sensor_readings.where("BATCH_ID is not null and SENSOR_ID is not null") \
            .select("BATCH_ID", "SENSOR_ID").distinct()
    sensors = sensor_links.groupBy("BATCH_ID").agg(F.count(F.lit(1)).alias("_S"))
    per_dev = feeds.deviations.where(F.col("BATCH_ID").isNotNull()) \
        .groupBy("BATCH_ID", "DEVIATION_ID").agg(F.max(F.col("SEVERITY") == "Critical").alias("_C"))
    devs = per_dev.groupBy("BATCH_ID").agg(count_where(F.col("_C")).alias("_C"),
                                           F.count(F.lit(1)).alias("_N"))
    ctx = (cur.join(tests, "BATCH_ID", "left").join(sensors, "BATCH_ID", "left")
           .join(devs, "BATCH_ID", "left").fillna(0, ["_F", "_E", "_S", "_C", "_N"]))
    triggers = [
        ("FDA-PEN-001", F.col("_F") >= 2),
        ("FDA-PEN-002", _per_hour("_S", "_H") >= 2),
        ("FDA-PEN-003", F.col("_C") >= 1),
        ("FDA-PEN-005", F.col("_N") >= 5),
        ("FDA-PEN-009", F.col("_E") >= 1),
    ]
    rules = current_rule_versions(feeds).where(F.col("IS_ACTIVE") == "TRUE").select(
        "PENALTY_RULE_ID", "APPLICABLE_PRODUCT_TYPE",
        F.lit(False).alias("AUTO_BLOCK_RELEASE"))
    pairs = match_rules(ctx, triggers, rules)
    return pairs.select("BATCH_ID", "PENALTY_RULE_ID",
                        sha256_hex("BATCH_ID", "PENALTY_RULE_ID").alias("HK_LINK"))


def rule_violations(feeds: Feeds, quality: DataFrame | None = None) -> DataFrame:
    """Rule violations of every batch from its quality features."""
    q = quality if quality is not None else quality_feature_table(feeds)
    return rule_violations_from(q, active_rule_versions(feeds))


def rule_overrides(feeds: Feeds, quality: DataFrame | None = None) -> DataFrame:
    """Override summary of every batch with at least one violation."""
    return rule_overrides_from(rule_violations(feeds, quality))

