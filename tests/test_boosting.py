"""Boosted trees on made-up rows: their splits, penalties and accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualivault.operators.boosting import TreeParams, _grow, _Layout, _Rows, fit_trees, load_trees, probability, save_trees


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 50, (1500, 4)).astype(float)
    y = ((x[:, 0] > 20) ^ (x[:, 1] > 30)).astype(int)
    return spark.createDataFrame([(i, int(b), 1.0, *map(float, a)) for i, (a, b) in enumerate(zip(x, y))],
                                 "id long, y int, w double, a double, b double, c double, d double").repartition(4).persist()


FEATURES = ["a", "b", "c", "d"]


def test_learns_an_interaction_and_agrees_with_itself(spark, rows, tmp_path):
    params = TreeParams(trees=40, max_depth=3, learning_rate=0.3)
    trees = fit_trees(rows.where("id < 1000"), FEATURES, "y", "w", "id", params)
    scored = rows.where("id >= 1000").select("y", probability(trees, FEATURES).alias("p")).toPandas()
    assert ((scored.p > 0.5) == (scored.y == 1)).mean() > 0.97 and scored.p.between(0, 1).all()
    shares = trees.importances(4)
    assert shares.sum() == pytest.approx(1) and shares[:2].sum() > 0.9
    again = fit_trees(rows.where("id < 1000").repartition(7), FEATURES, "y", "w", "id", params)
    assert (again.value == trees.value).all() and (again.threshold == trees.threshold).all()
    save_trees(spark, trees, str(tmp_path / "trees"))
    assert (load_trees(spark, str(tmp_path / "trees")).value == trees.value).all()


def test_one_split_follows_from_the_sums(spark):
    # label 1 above 2; a single leaf value is -G / (H + l2), as chances start at a half
    data = spark.createDataFrame([(i, int(i % 5 > 2), 1.0, float(i % 5)) for i in range(100)], "id long, y int, w double, a double")
    params = TreeParams(trees=1, max_depth=1, learning_rate=1, row_subsample=1, feature_subsample=1, l1=0, l2=1)
    trees = fit_trees(data, ["a"], "y", "w", "id", params)
    assert trees.threshold.tolist() == [[2.0]] and trees.value[0] == pytest.approx([-30 / 16, 20 / 11])
    assert np.isinf(fit_trees(data, ["a"], "y", "w", "id", TreeParams(trees=1, max_depth=1, split_cost=1000)).threshold).all()
    few = fit_trees(data.withColumn("w", F.lit(0.01)), ["a"], "y", "w", "id", params)
    assert np.isinf(few.threshold).all()


def test_a_sample_bounds_what_is_fitted(rows):
    small = fit_trees(rows, FEATURES, "y", "w", "id", TreeParams(trees=3, max_rows=100))
    assert len(small.value) == 3


def test_rows_in_many_tasks_are_all_learned_from(spark, rows):
    # without drawing rows, sums over partitions are those of one task, up to rounding
    params = dict(trees=5, max_depth=3, learning_rate=0.3, row_subsample=1)
    alone, together = (fit_trees(rows, FEATURES, "y", "w", "id", TreeParams(task_rows=n, **params)) for n in (1500, 1000))
    assert (alone.feature == together.feature).all() and (alone.threshold == together.threshold).all()
    assert together.value == pytest.approx(alone.value) and together.gain == pytest.approx(alone.gain)
    drawn = fit_trees(rows, FEATURES, "y", "w", "id", TreeParams(trees=15, max_depth=3, learning_rate=0.6, task_rows=1000))
    scored = rows.select("y", probability(drawn, FEATURES).alias("p")).toPandas()
    assert ((scored.p > 0.5) == (scored.y == 1)).mean() > 0.97


def test_a_level_adds_up_only_the_lighter_child_of_each_node():
    rng = np.random.default_rng(2)
    binned = rng.integers(0, 8, (4, 1000)).astype(np.uint8)
    params = TreeParams(max_depth=4, row_subsample=1, feature_subsample=1)
    layout = _Layout([np.arange(7.0)] * 4)
    rows = _Rows(layout, binned, (binned[0] > 5) * 1.0, np.ones(1000)).begin(0, 2.0**-40, params)
    added = []

    def sums(split, level, counted):
        found = rows.sums(split, level, counted)
        added.append(int(counted[rows.node].sum()))
        return found

    split, value = _grow(sums, layout, rows.features, params)
    assert split[:2, 0].tolist() == [0, 5] and added[0] == 1000 and max(added[1:]) <= 500
    # a leaf's value follows from all of its rows, added up or not
    rows.add(split, value, params)
    g, h = (np.bincount(np.unique(rows.margin, return_inverse=True)[1], x) for x in rows.slopes)
    assert np.unique(rows.margin) == pytest.approx(-np.sign(g) * np.maximum(abs(g) - 0.05, 0) / (h + 1) * 0.05)
