"""Question routing and what-if inputs against plain-Python versions of the rules."""

from __future__ import annotations

import tempfile

import pandas as pd
import pytest
from qualivault.plans import assistant
from qualivault.plans.gold import BatchContext
from qualivault.plans.model import ModelParams, train_release_model


# Questions made up for the test, with the report that each should get: mixed case,
# padding, tabs, other languages, no topic.
QUESTIONS = [
    ("How do I IMPROVE this batch?", "PB-000-000001", "batch_improvement"),
    ("How do I improve this batch?", None, "general"),
    ("  Which batches FAILED last week?\t", None, "failed_batches"),
    ("which batches were released", None, "released"),
    ("show temperature excursions", "PB-000-000002", "temp_batch"),
    ("show temperature excursions", "", "temp_all"),
    ("Wie viele Chargen?", None, "general"),
    ("kpi summary please", None, "kpi_summary"),
    ("any deviation here?", None, "deviation_all"),
    ("any deviation here?", "PB-000-000002", "deviation_batch"),
    ("what if I change the parameter", None, "simulation_hint"),
    ("FDA compliance status", "PB-000-000003", "fda_batch"),
    ("cfr references", None, "fda_all"),
    ("Why was this batch rejected?", "PB-000-000003", "batch_detail"),
    ("total revenue and profit", None, "financial"),
    ("compare the products", None, "product_analysis"),
    ("which ones are at risk", None, "high_risk"),
    (None, None, "general"),
]


def test_questions_reach_their_report(spark):
    rows = [(str(i), text, batch) for i, (text, batch, _) in enumerate(QUESTIONS)]
    df = spark.createDataFrame(rows, "QUESTION_ID string, QUESTION_TEXT string, BATCH_CONTEXT string")
    got = {int(r.QUESTION_ID): r.INTENT for r in assistant.route_questions(df).collect()}
    assert [got[i] for i in range(len(QUESTIONS))] == [intent for *_, intent in QUESTIONS]
