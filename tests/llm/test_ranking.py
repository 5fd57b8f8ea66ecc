"""Ranked documents against scores computed for every item and document in turn."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualivault.llm.ranking import accumulate, search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, most):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    N, L = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in queries.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * N // L if L else 0
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("most, block, query_bytes", [(5, 4_000_000, 1 << 20), (50, 60, 200), (3, 200, 1 << 20)])
def test_ranks_and_scores(spark, most, block, query_bytes):
    rng = random.Random(4)  # made-up texts
    vocabulary = [f"w{i}" for i in range(60)] + ["Ä", "ä", "THE", "the", "42"]
    odds = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: rng.choice([" ", ", ", "_"]).join(rng.choices(vocabulary, odds, k=n))
    docs = [(i * 7 % 501, text(rng.choice([0, 1, 5, 20, 90]))) for i in range(400)]
    docs += [(900, None), (901, ""), (None, text(30)), (902, text(20_000)), docs[5], docs[5]]
    items = [(i, text(rng.choice([1, 4, 12, 30]))) for i in range(15)] + [(20, None), (21, "..."), (3, "w50 w51"), (None, "w3 w40"), (22, "unknown"), (23, "w7 w7 W7")]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(7),
                 spark.createDataFrame(items, "item_id long, text string"), most=most, block_postings=block, query_bytes=query_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, most)


def test_no_accumulators_once_places_are_taken():
    # two documents with the rare term; the frequent one can't lift others above them
    first, doc, gain = np.array([0, 2, 7]), np.array([0, 1, 0, 1, 2, 3, 4]), np.array([50, 40, 5, 4, 6, 6, 6])
    args = np.array([0, 1]), first, doc, gain, np.array([50, 6]), 5
    assert accumulate(*args, most=2, to_beat=0).tolist() == [55, 44, 0, 0, 0]
    assert accumulate(*args, most=3, to_beat=0).tolist() == [55, 44, 6, 6, 6]
    assert accumulate(*args, most=3, to_beat=7).tolist() == [55, 44, 0, 0, 0]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(docs, items.limit(0)).collect() == [] and search(docs.limit(0), items).collect() == []
    assert search(docs, items).first().rank == 1
