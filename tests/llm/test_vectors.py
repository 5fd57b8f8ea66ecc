"""Linked vectors against the cosine of every two."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualivault.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows):
    unit = {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.array(v, np.float32).astype(float)
            unit[i] = (x / np.linalg.norm(x), label)
    link = {i: {j for j in unit if j != i and unit[i][1] == unit[j][1] and len(unit[i][0]) == len(unit[j][0]) and unit[i][0] @ unit[j][0] >= 0.98} for i in unit}
    out = []
    for i, _, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = link.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out.append((i, len(link.get(i, ())), min(seen), min(seen) == i))
    return sorted(out)


@pytest.mark.parametrize("block_rows", [512, 20])
def test_links_and_components(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 32))
    rows = []
    for i in range(500):
        c = rng.integers(0, 3 if i % 3 == 0 else 40)
        rows.append((i * 7, [float(x) for x in centres[c] * rng.uniform(0.5, 2) + 0.1 * rng.standard_normal(32)], int(c % 4)))
    rows += [(9001, None, 1), (9002, [], 1), (9003, [0.0] * 32, 1), (9004, [float("nan")] + [1.0] * 31, 1), (9005, [None] + [1.0] * 31, 1),
             (9006, rows[0][1], None), (9007, rows[0][1], rows[0][2]), (9008, [1.0, 2.0], 1), (9009, [2.0, 4.0], 1), (9010, [float("inf")] * 32, 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("x")), block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_no_usable_vector(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    got = near_duplicate_vectors(spark.createDataFrame([(1, None, 2), (None, [1.0], 1)], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 0, 1, True), (None, 0, None, True)]


@pytest.mark.parametrize("block_rows", [512, 3])
def test_repeated_rows_count_once(spark, block_rows):
    rng = np.random.default_rng(5)
    base = rng.standard_normal(16)
    rows = [(i, [float(x) for x in base + 0.02 * rng.standard_normal(16)], 1) for i in range(8)] + [(9, [float(x) for x in -base], 1)]
    rows += rows[:5] + rows[:2] + rows[-1:]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_many_equal_vectors_are_compared_once(spark):
    one, near, other = [1.0] * 8, [1.0] * 7 + [1.2], [1.0, -1.0] * 4
    rows = [(i, one, 1) for i in range(30_000)] + [(i, near, 1) for i in range(30_000, 30_010)] + [(40_000, other, 1), (40_001, one, 2)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    links = {(r.n_links, r.component_id): r["count"] for r in got.groupBy("n_links", "component_id").count().collect()}
    assert links == {(30_009, 0): 30_010, (0, 40_000): 1, (0, 40_001): 1}


@pytest.mark.parametrize("common", [0.0, 0.5, 0.8])
def test_pairs_at_the_limit_are_found(spark, common):
    """Pairs at a cosine of just 0.98, among vectors that have much in common."""
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    x = unit(np.sqrt(common) * unit(np.ones(64)) + np.sqrt(1 - common) * unit(rng.standard_normal((1500, 64))))
    aside = rng.standard_normal(x.shape)
    aside = unit(aside - (aside * x).sum(1, keepdims=True) * x)
    y = 0.9801 * x + np.sqrt(1 - 0.9801**2) * aside
    rows = [(i, [float(v) for v in row], 1) for i, row in enumerate(np.concatenate([x, y]))]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = got.where("vec_id >= 1500 and component_id <= vec_id - 1500").count()
    assert found >= 0.985 * 1500
