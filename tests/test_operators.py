"""Reusable operators on built rows, including a key holding most of the rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from qualivault.operators.dedupe import latest_per_key
from qualivault.operators.ranking import number_rows
from qualivault.operators.vault import mark_current, not_yet_stored


def test_number_rows_matches_sorted_order(spark):
    rnd = random.Random(7)
    # one date carries most rows; probabilities repeat, ids break ties
    rows = [("2026-01-01" if i % 3 else f"2026-02-{1 + i % 27:02d}", round(rnd.random(), 2), f"B{i:05d}")
            for i in range(3000)] + [(None, 0.5, "B99999")]
    df = spark.createDataFrame(rows, "D string, P double, ID string").repartition(7)
    order = [F.col("D").desc_nulls_last(), F.col("P").desc(), F.col("ID")]
    got = number_rows(df, order, "N").toPandas().sort_values("N")
    exp = sorted(rows, key=lambda r: (r[0] is None, tuple(-ord(c) for c in (r[0] or "")), -r[1], r[2]))
    assert list(got.N) == list(range(1, len(rows) + 1))
    assert list(got.ID) == [r[2] for r in exp]


def test_latest_per_key_with_hot_key_and_null_order(spark):
    rows = [("K1", i, None if i % 5 == 0 else i * 10, f"v{i}") for i in range(2000)]
    rows += [("K2", 1, None, "only"), (None, 3, 3, "dropped")]
    df = spark.createDataFrame(rows, "K string, A int, B int, V string").repartition(5)
    got = {r.K: r for r in latest_per_key(df, ["K"], ["A", "B"]).collect()}
    assert set(got) == {"K1", "K2"}
    assert got["K1"].V == "v1999" and got["K2"].V == "only"
    # nulls rank lowest in the second ordering column
    tie = spark.createDataFrame([("K", 1, None, "a"), ("K", 1, 5, "b")], "K string, A int, B int, V string")
    assert latest_per_key(tie, ["K"], ["A", "B"]).first().V == "b"


def test_mark_current_one_per_key(spark):
    rows = [("K", f"2025-01-{d:02d}", None if d == 3 else d) for d in range(1, 29)] + [("J", "2025-01-01", None)]
    df = spark.createDataFrame(rows, "K string, L string, U int")
    got = mark_current(df, "K", ["L", "U"]).where("IS_CURRENT").collect()
    assert sorted((r.K, r.L) for r in got) == [("J", "2025-01-01"), ("K", "2025-01-28")]


def test_not_yet_stored_is_null_safe(spark):
    stored = spark.createDataFrame([("A", None), ("B", "x")], "K string, C string")
    cand = spark.createDataFrame([("A", None), ("A", "y"), ("B", "x"), ("C", None)], "K string, C string")
    got = sorted((r.K, r.C) for r in not_yet_stored(cand, stored, ["K", "C"]).collect())
    assert got == [("A", "y"), ("C", None)]
