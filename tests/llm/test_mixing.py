"""Source targets against resharing step by step, and the copies against the promises made for them."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from qualivault.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string"


def targets(sizes, weights, most):
    """Every source above its limit stops there, and the others share what is left, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        rest, shares = total - sum(fixed.values()), sum(weight[s] for s in free)
        given = {s: rest * weight[s] / shares for s in free}
        above = [s for s in free if given[s] > most * sizes[s]]
        if not above:
            return fixed | given
        fixed |= {s: most * sizes[s] for s in above}


@pytest.mark.parametrize("names, weights", [(["b", "a", "C", None, "é", "😀", "z"], (5, 2, 1)), (["x"], (5, 2, 1)), (["a", "b", "c"], (1, 1, 200))])
def test_mix(spark, names, weights):
    rng = random.Random(6)  # made-up texts
    rows = [(i, rng.choice([" ", "\t", "\n "]).join(["wörd"] * min(2000, int(rng.paretovariate(0.9)))), names[0] if i % 3 else rng.choice(names)) for i in range(3000)]
    rows += [(9001, None, names[0]), (9002, "", names[-1]), (9003, " \r\n", None if None in names else names[0]), (None, "a b", names[0]), rows[4], rows[4], (9004, "w " * 50_000, names[0])]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("x"))
    got = mix_sources(table.repartition(7), weights=weights).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(i), len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, text, _ in rows)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    wanted = targets(sizes, weights, 3)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    for name, size in sizes.items():
        longest = max(r.size for r in got if r.source == name)
        assert abs(taken[name] - wanted[name]) <= longest + 1e-4 * size
    again = mix_sources(table.repartition(3), weights=weights)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    got = mix_sources(spark.createDataFrame([(1, "", "a"), (2, None, None)], SCHEMA)).collect()
    assert sorted((r.doc_id, r.size, r.source_size, r.target, r.taken) for r in got) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    only = mix_sources(spark.createDataFrame([(1, "a b", "a"), (2, None, "b")], SCHEMA)).collect()
    assert sorted((r.doc_id, r.target, r.taken) for r in only) == [(1, 2.0, 2), (2, 0.0, 0)]
