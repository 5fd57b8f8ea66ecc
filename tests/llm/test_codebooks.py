"""Vector codes against Lloyd's rounds that compare every part with every entry."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualivault.llm.codebooks import compress_vectors, digest, with_label_error

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, parts, entries, rounds):
    kept = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(np.int64), label) for i, v, label in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    longest = max(len(v) for _, v, _ in kept)
    width = -(-longest // parts)
    x = np.array([np.pad(v, (0, parts * width - len(v))) for _, v, _ in kept]).reshape(-1, parts, width)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1].tolist()))[:entries]
    books = x[first].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((x[:, :, None] - books[None]) ** 2).sum(3)
        entry = apart.argmin(2)
        for p in range(parts if not last else 0):
            for e in set(entry[:, p]):
                mine = x[entry[:, p] == e, p]
                books[p, e] = mine.sum(0) // len(mine)
    error = apart.min(2).sum(1)
    by_label = Counter()
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    return books, sorted(((i, label, entry[n].tolist(), int(error[n]), by_label[label]) for n, (i, _, label) in enumerate(kept)), key=str)


def made_up(n, size, seed, spread):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((9, size))
    return [(i * 3 % 1009, [float(x) for x in centres[i % 9] + spread * rng.standard_normal(size)], int(i % 4) or None) for i in range(n)]


@pytest.mark.parametrize("size, spread, entries", [(16, 0.05, 20), (10, 1.0, 33), (4, 0.0, 12)])
def test_codes(spark, size, spread, entries):
    rows = made_up(700, size, 1, spread)
    rows += [(5000, None, 1), (5001, [float("nan")] * size, 1), (5002, [None] * size, 1), (5003, [float("inf")] * size, None), (None, rows[3][1], 2),
             (5004, [0.0] * size, 1), (5005, [0.5], 1), rows[0], rows[0], rows[8]]
    books, wanted = expected(rows, 4, entries, 3)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("entry", F.lit("x")).repartition(5)
    coded, found = compress_vectors(table, entries=entries, rounds=3)
    assert (found == books).all()
    got = with_label_error(coded).select("vec_id", "label", "entry", "error", "label_error")
    assert sorted(map(tuple, got.collect()), key=str) == wanted


def test_fewer_vectors_than_entries(spark):
    rows = [(2, [1.0, 2.0, 3.0, 4.0], None), (1, [0.0, -0.0001, 0.5, 1.0], 7)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books[:, :, 0].tolist() == [[0, 1024], [-1, 2048], [512, 3072], [1024, 4096]]
    assert sorted(tuple(r.entry) for r in coded.collect()) == [(0, 0, 0, 0), (1, 1, 1, 1)]
    assert digest(books) == hashlib.sha256(b"0,1024,-1,2048,512,3072,1024,4096").hexdigest()


def test_no_usable_vector(spark):
    for rows in ([], [(1, None, 1), (2, [float("inf")], 1)]):
        coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert with_label_error(coded).collect() == [] and digest(books) == hashlib.sha256(b"").hexdigest()
