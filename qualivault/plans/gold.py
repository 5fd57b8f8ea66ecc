"""Gold layer: predictions, final decisions, descriptive batch facts, top
deviations, risk tags, narrative reasons, risks and the one-row-per-batch
fact table.

``BatchContext`` builds each shared per-batch DataFrame once per plan (the
current batch records, the quality features, financials, violations, ...),
so a job that needs several of them references one logical subplan each.
Predictions come from a trained model or can be supplied directly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualivault.functions import decision as D
from qualivault.functions.columns import round_half_up
from qualivault.operators.dedupe import latest_per_key
from qualivault.plans import features as fe
from qualivault.plans import finance as fin
from qualivault.plans import rules as ru
from qualivault.plans.model import ReleaseModel, score_batches
from qualivault.sources.feeds import Feeds


class BatchContext:
    """Per-batch building blocks over one set of feeds."""

    def __init__(self, feeds: Feeds, model: ReleaseModel | None = None,
                 predictions: DataFrame | None = None,
                 thresholds: D.Thresholds = D.Thresholds(), sensors: DataFrame | None = None):
        self.feeds = feeds
        self.spark = feeds.spark
        self._model = model
        self._predictions = predictions
        self.thresholds = thresholds
        self.sensors = sensors

    @property
    def model(self) -> ReleaseModel | None:
        return self._model

    @cached_property
    def current(self) -> DataFrame:
        return fe.current_batch_rows(self.feeds)

    @cached_property
    def quality(self) -> DataFrame:
        return fe.quality_feature_table(self.feeds, self.current, self.sensors)

    @cached_property
    def temporal(self) -> DataFrame:
        return fe.temporal_buckets(self.feeds, self.current)

    @cached_property
    def ml_input(self) -> DataFrame:
        return fe.ml_input_from(self.quality, self.temporal)

    @cached_property
    def enhanced(self) -> DataFrame:
        return fe.ml_enhanced_from(self.current, fe.delivery_metrics(self.feeds))

    @cached_property
    def financial(self) -> DataFrame:
        return fin.financial_features(self.feeds, self.current)

    @cached_property
    def active_rules(self) -> DataFrame:
        return ru.active_rule_versions(self.feeds)

    @cached_property
    def violations(self) -> DataFrame:
        return ru.rule_violations_from(self.quality, self.active_rules)

    @cached_property
    def overrides(self) -> DataFrame:
        return ru.rule_overrides_from(self.violations)

    @cached_property
    def predictions(self) -> DataFrame:
        if self._predictions is not None:
            return self._predictions
        if self._model is None:
            raise ValueError("a trained model or a predictions frame is required")
        return score_batches(self.ml_input, self._model, self.thresholds)

    @cached_property
    def decisions(self) -> DataFrame:
        return final_decisions(self.predictions, self.quality, self.overrides)

    @cached_property
    def financial_risk(self) -> DataFrame:
        return fin.financial_risk(self.financial, self.enhanced)

    @cached_property
    def pnl(self) -> DataFrame:
        return fin.pnl_by_decision(self.financial, self.overrides)

    @cached_property
    def overall_risk(self) -> DataFrame:
        return overall_risk(self.predictions, self.financial_risk)

    @cached_property
    def meta(self) -> DataFrame:
        return batch_meta(self.current)

    @cached_property
    def tags(self) -> DataFrame:
        return risk_tags(self.quality)

    @cached_property
    def top_deviations(self) -> DataFrame:
        return top3_deviations(self.feeds, self.current.select("BATCH_ID"))

    @cached_property
    def fact(self) -> DataFrame:
        return batch_fact(self)


def final_decisions(predictions: DataFrame, quality: DataFrame, overrides: DataFrame) -> DataFrame:
    """Model action combined with hard quality rules and regulatory overrides."""
    df = predictions.select("BATCH_ID", "ML_ACTION") \
        .join(quality.select("BATCH_ID", "STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG"), "BATCH_ID", "left") \
        .join(overrides.select("BATCH_ID", "HAS_AUTO_BLOCK_RULE", "FDA_CRITICAL_VIOLATIONS",
                               "MAX_HOLD_DAYS"), "BATCH_ID", "left")
    reason = D.override_reason("STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG", "HAS_AUTO_BLOCK_RULE",
                               "FDA_CRITICAL_VIOLATIONS", "MAX_HOLD_DAYS", "ML_ACTION")
    return df.select("BATCH_ID", "ML_ACTION", reason.alias("RULE_OVERRIDE_REASON")).select(
        "BATCH_ID", "ML_ACTION",
        D.final_decision("RULE_OVERRIDE_REASON", "ML_ACTION").alias("FINAL_DECISION"),
        "RULE_OVERRIDE_REASON",
        F.col("RULE_OVERRIDE_REASON").isNotNull().alias("IS_OVERRIDDEN"))


def rule_change_impact(ctx: BatchContext, new_rules: DataFrame) -> DataFrame:
    """Every batch's violations, blocks, penalties and decision under the rules in force and under new ones.

    The model's action stays the same, and nothing is stored.
    """
    wanted = {"FDA_VIOLATION_COUNT": "VIOLATIONS", "HAS_AUTO_BLOCK_RULE": "AUTO_BLOCK", "TOTAL_ESTIMATED_PENALTY_USD": "PENALTY_USD",
              "FDA_CRITICAL_VIOLATIONS": "CRITICAL", "MAX_HOLD_DAYS": "HOLD_DAYS"}
    df = (ctx.quality.select("BATCH_ID", "STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG")
          .join(ctx.predictions.select("BATCH_ID", "ML_ACTION"), "BATCH_ID", "left").join(ctx.financial, "BATCH_ID", "left"))
    for age, rules in (("OLD", ctx.active_rules), ("NEW", new_rules)):
        found = ru.rule_overrides_from(ru.rule_violations_from(ctx.quality, rules))
        df = df.join(found.select("BATCH_ID", *[F.col(c).alias(f"{age}_{name}") for c, name in wanted.items()]), "BATCH_ID", "left")
    df = df.fillna(0, [f"{age}_{name}" for age in ("OLD", "NEW") for name in wanted.values()])
    for age in ("OLD", "NEW"):
        reason = D.override_reason("STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG", f"{age}_AUTO_BLOCK", f"{age}_CRITICAL", f"{age}_HOLD_DAYS", "ML_ACTION")
        df = df.withColumn("_REASON", reason).withColumn(f"{age}_DECISION", D.final_decision("_REASON", "ML_ACTION"))
    old, new = (D.pnl(f"{age}_DECISION", "TOTAL_COMMITTED_REVENUE", "TOTAL_PENALTY_EXPOSURE", "TOTAL_MATERIAL_COST", f"{age}_PENALTY_USD")["FINAL_PROFIT"]
                for age in ("OLD", "NEW"))
    return df.select("BATCH_ID", *[f"{age}_{name}" for name in ("VIOLATIONS", "AUTO_BLOCK", "PENALTY_USD", "DECISION") for age in ("OLD", "NEW")],
                     (new - old).alias("PROFIT_CHANGE"))


def overall_risk_expr(p="FAILURE_PROBABILITY", financial="FINANCIAL_RISK") -> F.Column:
    """Model probability and financial risk (0.5 when missing) blended 60/40."""
    fr = F.coalesce(F.col(financial), F.lit(0.5))
    return round_half_up(F.col(p) * 0.6 + fr * 0.4, 4)


def overall_risk(predictions: DataFrame, financial_risk: DataFrame) -> DataFrame:
    df = predictions.select("BATCH_ID", "FAILURE_PROBABILITY") \
        .join(financial_risk, "BATCH_ID", "left")
    return df.select("BATCH_ID", overall_risk_expr().alias("OVERALL_RISK_SCORE"))


def batch_meta(current: DataFrame) -> DataFrame:
    """Descriptive facts of each batch's current record and its dosage form."""
    return current.select(
        "BATCH_ID", "PRODUCT_ID",
        F.coalesce(F.col("PRODUCT_NAME"), F.col("PRODUCT_ID")).alias("PRODUCT_NAME"),
        "PRODUCT_TYPE", "BATCH_SIZE", F.col("PLANNED_RELEASE_DATE").alias("BATCH_DATE"),
        "BATCH_STATUS", "PLANT_ID", D.dosage_form("PRODUCT_TYPE").alias("DOSAGE_FORM"),
        F.lit(None).cast("string").alias("THERAPEUTIC_AREA"))


def risk_tags(quality: DataFrame) -> DataFrame:
    return quality.select("BATCH_ID", *[D.risk_tag(n).alias(n) for n in D.RISK_TAG_RULES])


# Priority of a deviation for the top-three list, by exact DEVIATION_TYPE text.
DEVIATION_PRIORITY = [("CRITICAL", 1), ("HIGH", 2), ("MAJOR", 3)]
DEVIATION_PRIORITY_OTHER = 4


def top3_deviations(feeds: Feeds, ids: DataFrame | None = None) -> DataFrame:
    """Up to three deviation types per batch by type priority, recency, id; pivoted.

    The rank-and-limit runs as a window with a per-batch limit of three,
    which Spark applies on each map partition before the shuffle, so a batch
    with very many deviations sends at most three rows per partition.
    """
    devs = latest_per_key(feeds.deviations, ["DEVIATION_ID"], ["_RAW_LOAD_TS"],
                          ["BATCH_ID", "DEVIATION_TYPE"])
    devs = devs.join(ids if ids is not None else fe.batch_ids(feeds), "BATCH_ID", "left_semi")
    prio = None
    for text, rank in DEVIATION_PRIORITY:
        cond = F.col("DEVIATION_TYPE") == text
        prio = F.when(cond, rank) if prio is None else prio.when(cond, rank)
    prio = prio.otherwise(DEVIATION_PRIORITY_OTHER)
    w = Window.partitionBy("BATCH_ID").orderBy(prio, F.col("_RAW_LOAD_TS").desc(),
                                               F.col("DEVIATION_ID"))
    ranked = devs.withColumn("_RN", F.row_number().over(w)).where(F.col("_RN") <= 3)
    return ranked.groupBy("BATCH_ID").agg(
        *[F.max(F.when(F.col("_RN") == i, F.col("DEVIATION_TYPE"))).alias(f"DEVIATION_{i}_NAME")
          for i in (1, 2, 3)])


def decision_reasons(ctx: BatchContext) -> DataFrame:
    """Narrative reason text for each scored batch."""
    df = ctx.predictions.select("BATCH_ID", "FAILURE_PROBABILITY", "ML_ACTION") \
        .join(ctx.quality.select("BATCH_ID", "STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG"),
              "BATCH_ID", "left") \
        .join(ctx.overrides.select("BATCH_ID", "HAS_AUTO_BLOCK_RULE", "CRITICAL_CFR_REFERENCE",
                                   "FDA_CRITICAL_VIOLATIONS", "MAX_HOLD_DAYS"), "BATCH_ID", "left")
    text = D.decision_reason_text("STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG",
                                  "HAS_AUTO_BLOCK_RULE", "CRITICAL_CFR_REFERENCE",
                                  "FDA_CRITICAL_VIOLATIONS", "ML_ACTION", "FAILURE_PROBABILITY",
                                  "MAX_HOLD_DAYS")
    return df.select("BATCH_ID", text.alias("AI_DECISION_REASON"))


OVERRIDE_DEFAULTS = {"HAS_AUTO_BLOCK_RULE": 0, "HAS_MANDATORY_CAPA": 0, "MAX_HOLD_DAYS": 0,
                     "FDA_VIOLATION_COUNT": 0, "FDA_CRITICAL_VIOLATIONS": 0,
                     "FDA_MAJOR_VIOLATIONS": 0, "TOTAL_ESTIMATED_PENALTY_USD": 0.0,
                     "FDA_CRITICAL_RATE": 0.0}

FACT_QUALITY_COLUMNS = [
    "BATCH_DURATION_HOURS", "TOTAL_TESTS", "FAILED_TESTS", "OOS_COUNT", "BORDERLINE_COUNT",
    "PASSED_TESTS", "PASS_RATE_PCT", "OOS_RATE_PCT", "FAIL_RATE_PCT", "STERILITY_FAIL_FLAG",
    "ENDOTOXIN_FAIL_FLAG", "POTENCY_FAIL_FLAG", "TEMP_VIOLATION_COUNT",
    "HUMIDITY_VIOLATION_COUNT", "PRESSURE_VIOLATION_COUNT", "TOTAL_IOT_VIOLATIONS",
    "AVG_TEMP_DEVIATION_C", "TEMP_MAX_EXCURSION_MINS", "TOTAL_DEVIATIONS",
    "CRITICAL_DEVIATION_COUNT", "HIGH_DEVIATION_COUNT", "WEIGHTED_DEVIATION_SCORE",
    "PROCESS_DEVIATION_COUNT", "EQUIPMENT_DEVIATION_COUNT", "HUMAN_DEVIATION_COUNT",
    "PROCESS_VARIANCE"]


def batch_fact(ctx: BatchContext) -> DataFrame:
    """One row per scored batch: meta, quality, score, overrides, tags, reasons, money.

    The per-batch inputs are joined once on BATCH_ID into one wide row; the
    decision, its reasons, tags, risks, bands and P&L are then column
    expressions on that row.
    """
    enhanced = ctx.enhanced.select(
        "BATCH_ID", F.col("START_HOUR").alias("BATCH_START_HOUR"),
        F.col("DAY_OF_WEEK").alias("BATCH_START_DOW"), F.col("IS_WEEKEND").alias("IS_WEEKEND_BATCH"),
        "IS_NIGHT_SHIFT", "TOTAL_DELIVERIES", "DELAYED_DELIVERIES", "FAILED_DELIVERIES",
        F.col("ON_TIME_RATE_PCT").alias("_ON_TIME"))
    quality = ctx.quality.select("BATCH_ID", *FACT_QUALITY_COLUMNS)
    wide = (ctx.predictions.select("BATCH_ID", "FAILURE_PROBABILITY", "RELEASE_SCORE", "ML_ACTION")
            .join(ctx.meta, "BATCH_ID", "left")
            .join(quality, "BATCH_ID", "left")
            .join(enhanced, "BATCH_ID", "left")
            .join(ctx.overrides, "BATCH_ID", "left")
            .join(ctx.top_deviations, "BATCH_ID", "left")
            .join(ctx.financial, "BATCH_ID", "left")
            .fillna(OVERRIDE_DEFAULTS))
    scored = wide.select(
        "*", *[D.risk_tag(n).alias(n) for n in D.RISK_TAG_RULES],
        fin.financial_risk_expr(on_time="_ON_TIME").alias("FINANCIAL_RISK_SCORE"),
        F.coalesce(F.col("_ON_TIME"), F.lit(100.0)).alias("ON_TIME_RATE_PCT")).drop("_ON_TIME")
    return with_decision(scored) \
        .withColumn("OVERALL_RISK_SCORE", overall_risk_expr(financial="FINANCIAL_RISK_SCORE")) \
        .withColumns({"RISK_BAND": D.risk_band("FAILURE_PROBABILITY"),
                      "RELEASE_SCORE_BAND": D.score_band("RELEASE_SCORE"),
                      "OVERALL_RISK_BAND": D.overall_risk_band("OVERALL_RISK_SCORE")})


def with_decision(rows: DataFrame) -> DataFrame:
    """Fact rows with the final decision that follows from ML_ACTION, its reasons and its money."""
    reason = D.override_reason("STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG", "HAS_AUTO_BLOCK_RULE",
                               "FDA_CRITICAL_VIOLATIONS", "MAX_HOLD_DAYS", "ML_ACTION")
    narrative = D.decision_reason_text("STERILITY_FAIL_FLAG", "ENDOTOXIN_FAIL_FLAG",
                                       "HAS_AUTO_BLOCK_RULE", "CRITICAL_CFR_REFERENCE",
                                       "FDA_CRITICAL_VIOLATIONS", "ML_ACTION", "FAILURE_PROBABILITY",
                                       "MAX_HOLD_DAYS")
    money = D.pnl("FINAL_DECISION", "TOTAL_COMMITTED_REVENUE", "TOTAL_PENALTY_EXPOSURE",
                  "TOTAL_MATERIAL_COST", "TOTAL_ESTIMATED_PENALTY_USD")
    return rows.withColumns({"RULE_OVERRIDE_REASON": reason, "AI_DECISION_REASON": narrative}) \
        .withColumns({"FINAL_DECISION": D.final_decision("RULE_OVERRIDE_REASON", "ML_ACTION"),
                      "IS_OVERRIDDEN": F.col("RULE_OVERRIDE_REASON").isNotNull()}) \
        .withColumns(money)
