"""Column builders on small rows built here, including odd values."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from qualivault.functions import columns as C


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_sha256_hex_matches_hashlib_and_propagates_null(spark):
    got = one(spark, C.sha256_hex("a", "b"), "a string, b string",
              [("PB-1", "P-1"), ("x", None), (" pb ", "é")])
    assert got[0] == hashlib.sha256(b"PB-1|P-1").hexdigest()
    assert got[1] is None
    assert got[2] == hashlib.sha256(" pb |é".encode()).hexdigest()


@pytest.mark.parametrize("start,end,expected", [
    (datetime(2025, 1, 1, 6, 59), datetime(2025, 1, 1, 7, 1), 1),
    (datetime(2025, 1, 1, 6, 0), datetime(2025, 1, 1, 6, 59), 0),
    (datetime(2025, 1, 2, 0, 30), datetime(2025, 1, 1, 22, 10), -2),
    (None, datetime(2025, 1, 1), 8),
])
def test_duration_hours_counts_hour_boundaries(spark, start, end, expected):
    got = one(spark, C.duration_hours("s", "e", 8), "s timestamp_ntz, e timestamp_ntz", [(start, end)])
    assert got == [expected]


@pytest.mark.parametrize("value,digits,expected", [
    (1.005, 2, 1.01), (-1.005, 2, -1.01), (12145.904999999999, 2, 12145.91), (0.12344, 4, 0.1234),
    (2.5, 0, 3.0), (None, 2, None)])
def test_round_half_away_from_zero(spark, value, digits, expected):
    assert one(spark, C.round_half_up("x", digits), "x double", [(value,)]) == [expected]


def test_number_text_drops_trailing_zero(spark):
    assert one(spark, C.number_text("x"), "x double", [(12.0,), (12.5,), (0.0,)]) == ["12", "12.5", "0"]


def test_text_is_true(spark):
    got = one(spark, C.text_is_true("t"), "t string", [("TRUE",), ("true",), (" TRUE",), (None,), ("Y",)])
    assert got == [True, True, False, False, False]


def test_safe_div(spark):
    got = one(spark, C.safe_div("a", "b"), "a long, b long", [(1, 2), (1, 0), (None, 2), (1, None)])
    assert got == [0.5, None, None, None]


def test_clip(spark):
    assert one(spark, C.clip("x", 0, 100), "x int", [(-5,), (50,), (500,), (None,)]) == [0, 50, 100, None]


def test_count_where_ignores_null(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert df.agg(C.count_where(F.col("x") > 1)).first()[0] == 1
