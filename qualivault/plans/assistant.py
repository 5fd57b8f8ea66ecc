"""Assistant questions: route each question to a canned query and answer it.

Routing labels a whole column of questions with one ordered CASE over
keyword containment tests on the lower-cased text; questions asked with a
batch open on screen can reach the batch-specific queries first.  Answers are
joins, not per-question query runs: portfolio-wide answers (a few bounded
rows per intent) are joined on the intent, batch-specific answers on the batch
in context.  Each answer row is returned as JSON text so that every intent's
differently shaped rows share one schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualivault.operators.joins import bounded_broadcast
from qualivault.plans import views as V

# Ordered intents: (intent, keywords, needs a batch in context).  The first
# intent with a keyword contained in the lower-cased question wins.  Keywords are
# word stems for what a report shows; narrow topics come before broad ones.
ROUTES = [
    ("simulation_hint", ["what if", "what-if", "simulat", "scenario", "suppose"], False),
    ("batch_improvement", ["improv", "remed", "correct", "instead of", "so that it", "need to do"], True),
    ("temp", ["temperatur", "humid", "pressure", "excursion", "sensor", "reading"], False),
    ("deviation", ["deviat", "capa", "root cause"], False),
    ("fda", ["violat", "regulat", "complian", "cfr", "fda"], False),
    ("financial", ["revenue", "cost", "margin", "profit", "penalt", "exposure"], False),
    ("batch_detail", ["this batch", "the batch", "why", "reason", "explain", "detail"], True),
    ("product_analysis", ["product", "dosage"], False),
    ("high_risk", ["risk", "probabil", "likely to fail"], False),
    ("failed_batches", ["fail", "reject", "on hold"], False),
    ("released", ["releas", "approv", "passed"], False),
    ("kpi_summary", ["kpi", "summar", "overview", "how many", "average"], False),
]
# Intents answered per batch in context, or portfolio-wide without one.
SPLIT_BY_CONTEXT = {"fda": ("fda_batch", "fda_all"), "temp": ("temp_batch", "temp_all"),
                    "deviation": ("deviation_batch", "deviation_all")}
NO_DATA_INTENTS = ["simulation_hint", "general"]


def _contains_any(text: Column, words: list[str]) -> Column:
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def route_questions(questions: DataFrame) -> DataFrame:
    """QUESTION_ID, BATCH_CONTEXT, HAS_CONTEXT and the INTENT each question routes to."""
    text = F.lower(F.col("QUESTION_TEXT"))
    has_ctx = F.coalesce(F.col("BATCH_CONTEXT") != "", F.lit(False))
    expr = None
    for intent, words, needs_ctx in ROUTES:
        cond = _contains_any(text, words)
        if needs_ctx:
            cond = has_ctx & cond
        if intent in SPLIT_BY_CONTEXT:
            with_ctx, without = SPLIT_BY_CONTEXT[intent]
            value = F.when(has_ctx, F.lit(with_ctx)).otherwise(F.lit(without))
        else:
            value = F.lit(intent)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return questions.select("QUESTION_ID", "BATCH_CONTEXT", has_ctx.alias("HAS_CONTEXT"),
                            expr.otherwise(F.lit("general")).alias("INTENT"))


def _as_rows(intent: str, df: DataFrame, order: Column) -> DataFrame:
    cols = [c for c in df.columns]
    return df.select(F.lit(intent).alias("INTENT"), order.alias("ANSWER_ROW_NO"),
                     F.to_json(F.struct(*cols)).alias("ANSWER"))


def portfolio_answers(fact: DataFrame, violations: DataFrame) -> DataFrame:
    """Answer rows of the intents that do not depend on a batch (bounded per intent)."""
    parts = [
        _as_rows("failed_batches", V.failed_batches_top10(fact), F.col("RANK_NO")),
        _as_rows("high_risk", V.high_risk_top10(fact), F.col("RANK_NO")),
        _as_rows("fda_all", V.fda_violations_top15(violations), F.col("RANK_NO")),
        _as_rows("released", V.released_top10(fact), F.col("RANK_NO")),
        _as_rows("financial", V.financial_summary(fact), F.lit(1)),
        _as_rows("temp_all", V.temperature_top10(fact), F.col("RANK_NO")),
        _as_rows("kpi_summary", V.kpi_summary(fact), F.lit(1)),
        _as_rows("product_analysis", V.product_type_summary(fact), F.col("ROW_NO")),
        _as_rows("deviation_all", V.deviation_top10(fact), F.col("RANK_NO")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# What a question about one batch asks for: why it was decided so, what its
# sensors saw, how far it deviated, and what stands in the way of a release.
BATCH_INTENT_COLUMNS = {
    "batch_detail": ["BATCH_ID", "FINAL_DECISION", "RULE_OVERRIDE_REASON", "AI_DECISION_REASON",
                     "FAILURE_PROBABILITY", "OVERALL_RISK_SCORE", "FINAL_PROFIT"],
    "temp_batch": ["BATCH_ID", "TOTAL_IOT_VIOLATIONS", "TEMP_VIOLATION_COUNT",
                   "TEMP_MAX_EXCURSION_MINS", "PRESSURE_VIOLATION_COUNT", "HUMIDITY_VIOLATION_COUNT"],
    "deviation_batch": ["BATCH_ID", "WEIGHTED_DEVIATION_SCORE", "TOTAL_DEVIATIONS",
                        "CRITICAL_DEVIATION_COUNT", "HIGH_DEVIATION_COUNT"],
}
IMPROVEMENT_FACT_COLUMNS = ["BATCH_ID", "FINAL_DECISION", "AI_DECISION_REASON", "OOS_COUNT",
                            "FAILED_TESTS", "TOTAL_IOT_VIOLATIONS", "TOTAL_DEVIATIONS"]
VIOLATION_ANSWER_COLUMNS = ["VIOLATION_CATEGORY", "PENALTY_RULE_ID", "VIOLATION_TYPE",
                            "AUTO_BLOCK_RELEASE", "MANDATORY_CAPA", "REGULATORY_HOLD_DAYS"]


def batch_answers(routed: DataFrame, fact: DataFrame, violations: DataFrame) -> DataFrame:
    """Answer rows of batch-specific intents, joined on the batch in context."""
    asked = routed.where(F.col("INTENT").isin("batch_improvement", "batch_detail", "temp_batch",
                                              "deviation_batch", "fda_batch")) \
        .select("QUESTION_ID", "INTENT", F.col("BATCH_CONTEXT").alias("BATCH_ID"))
    parts = []
    for intent, cols in BATCH_INTENT_COLUMNS.items():
        q = asked.where(F.col("INTENT") == intent)
        rows = q.join(fact.select(*cols), "BATCH_ID")
        parts.append(rows.select("QUESTION_ID", "INTENT", F.lit(1).alias("ANSWER_ROW_NO"),
                                 F.to_json(F.struct(*cols)).alias("ANSWER")))
    # improvement: fact row joined with each violated rule, most severe category first
    imp = asked.where(F.col("INTENT") == "batch_improvement") \
        .join(fact.select(*IMPROVEMENT_FACT_COLUMNS), "BATCH_ID") \
        .join(violations.select("BATCH_ID", *VIOLATION_ANSWER_COLUMNS), "BATCH_ID", "left")
    fda = asked.where(F.col("INTENT") == "fda_batch") \
        .join(violations.select("BATCH_ID", *VIOLATION_ANSWER_COLUMNS), "BATCH_ID")
    for df, cols in [(imp, IMPROVEMENT_FACT_COLUMNS + VIOLATION_ANSWER_COLUMNS),
                     (fda, ["BATCH_ID"] + VIOLATION_ANSWER_COLUMNS)]:
        w = Window.partitionBy("QUESTION_ID").orderBy(
            F.col("VIOLATION_CATEGORY").asc_nulls_last(), F.col("PENALTY_RULE_ID").asc_nulls_last())
        parts.append(df.select("QUESTION_ID", "INTENT",
                               F.row_number().over(w).alias("ANSWER_ROW_NO"),
                               F.to_json(F.struct(*cols)).alias("ANSWER")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_questions(questions: DataFrame, fact: DataFrame, violations: DataFrame) -> DataFrame:
    """Every question with its intent and the rows of the canned query it routes to.

    Questions whose intent returns no data (or whose batch is unknown) keep
    one row with a null answer.
    """
    routed = route_questions(questions)
    general = bounded_broadcast(portfolio_answers(fact, violations))
    by_intent = routed.join(general, "INTENT") \
        .select("QUESTION_ID", "INTENT", "ANSWER_ROW_NO", "ANSWER")
    by_batch = batch_answers(routed, fact, violations)
    answered = by_intent.unionByName(by_batch)
    unanswered = routed.join(answered.select("QUESTION_ID").distinct(), "QUESTION_ID", "left_anti") \
        .select("QUESTION_ID", "INTENT", F.lit(None).cast("int").alias("ANSWER_ROW_NO"),
                F.lit(None).cast("string").alias("ANSWER"))
    return answered.unionByName(unanswered)
