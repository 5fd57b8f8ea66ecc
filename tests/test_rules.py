"""Rule matching, scoring and the dashboard filter on rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from qualivault.plans import model, refresh, views
from qualivault.plans.rules import rule_violations_from

QUALITY = ("BATCH_ID string, PRODUCT_TYPE string, FAILED_TESTS long, OOS_COUNT long, TOTAL_IOT_VIOLATIONS long, BATCH_DURATION_HOURS long, "
           "CRITICAL_DEVIATION_COUNT long, TOTAL_DEVIATIONS long, ENDOTOXIN_FAIL_FLAG int, STERILITY_FAIL_FLAG int")
RULES = ("PENALTY_RULE_ID string, APPLICABLE_PRODUCT_TYPE string, AUTO_BLOCK_RELEASE boolean, MANDATORY_CAPA boolean, CFR_REFERENCE string, VIOLATION_TYPE string, "
         "VIOLATION_CATEGORY string, REGULATORY_HOLD_DAYS int, MIN_PENALTY_USD double, MAX_PENALTY_USD double")


def test_sterility_failure_triggers_only_rules_without_a_trigger_of_their_own(spark):
    quality = spark.createDataFrame([("B1", "Vaccine", 0, 0, 0, 10, 0, 0, 0, 1), ("B2", "Vaccine", 0, 0, 0, 10, 1, 0, 1, 1), ("B3", "Vaccine", 0, 0, 0, 10, 0, 0, 0, 0)], QUALITY)
    rules = spark.createDataFrame([(f"FDA-PEN-{n:03d}", kind, block, False, "x", "x", "MAJOR", 0, 1.0, 2.0)
                                   for n, kind, block in [(3, None, True), (9, None, True), (4, None, True), (6, "Injection", True), (7, None, False)]], RULES)
    got = {(r.BATCH_ID, r.PENALTY_RULE_ID) for r in rule_violations_from(quality, rules).collect()}
    assert got == {("B1", "FDA-PEN-004"), ("B2", "FDA-PEN-003"), ("B2", "FDA-PEN-004"), ("B2", "FDA-PEN-009")}


def test_missing_probability_never_releases(spark, monkeypatch):
    rows = spark.createDataFrame([("B1", None, 0, 0), ("B2", 0.1, 0, 0), ("B3", None, 1, 1), ("B4", 1.5, 0, 0)], "BATCH_ID string, _P_MODEL double, STERILITY_FAIL_FLAG int, ENDOTOXIN_FAIL_FLAG int")
    monkeypatch.setattr(model, "failure_probability", lambda _, df: df)
    scored = model.score_batches(rows, None)
    assert {r.BATCH_ID: (r.FAILURE_PROBABILITY, r.ML_ACTION) for r in scored.collect()} == {"B1": (None, "REJECT"), "B2": (0.1, "RELEASE"), "B3": (1.0, "REJECT"), "B4": (1.0, "REJECT")}
    check = model.probability_range_check(scored, rows).first()
    assert (check.NULL_PROBABILITIES, check.PASSED) == (1, False)


def test_null_filters_mean_any(spark):
    fact = spark.createDataFrame([(f"B{i}", t, d, 0.5) for i, (t, d) in enumerate([("Vaccine", "REJECT"), ("Topical", "REJECT"), ("Topical", "HOLD"), (None, "REJECT")])],
                                 "BATCH_ID string, PRODUCT_TYPE string, FINAL_DECISION string, FAILURE_PROBABILITY double")
    for name in ("BATCH_DATE",):
        fact = fact.withColumn(name, F.lit("2026-01-01").cast("date"))
    ids = lambda *f: {r.BATCH_ID for r in views.batch_list_filtered(fact, *f).collect()}
    assert ids("REJECT", None) == {"B0", "B1", "B3"}
    assert ids(None, "Topical") == {"B1", "B2"}
    assert ids(None, None) == {"B0", "B1", "B2", "B3"}


def test_run_log_keeps_the_whole_error():
    logged = []

    class Log:
        def log(self, *args, **more):
            logged.append(more)

    def fail():
        raise ValueError("x" * 9000)

    with pytest.raises(ValueError):
        refresh.run_logged(Log(), "r", 1, "GOLD", fail)
    assert logged[-1]["error"] == "ValueError: " + "x" * 9000
