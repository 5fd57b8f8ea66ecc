"""Repeated passages against a search that compares every passage with every other."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from qualivault.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string"


def expected(rows, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    count = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for (doc, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - width + 1):
            if count[tuple(w[i:i + width])] > 1:
                gone.update(range(i, i + width))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def corpus(seed):
    """Made-up texts of few different words, with shared passages, copies and odd rows."""
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n))
    shared = [text(n) for n in (8, 12, 30, 60)]
    rows = []
    for i in range(60):
        parts = [text(rng.randint(0, 40)), *rng.sample(shared, rng.randint(0, 3)), text(rng.randint(0, 9))]
        rows.append((i, rng.choice([" ", "\n", "\t \r"]).join(parts)))
    rows += [(100, None), (101, ""), (102, " \n"), (103, "x " * 50), (104, "é ü ß " * 9), (None, shared[3]), (None, text(30)), rows[5], rows[5], (7, shared[2])]
    return rows


@pytest.mark.parametrize(("width", "group_rows"), [(10, 1000), (10, 3), (20, 2), (3, 5)])
def test_removes_exactly_the_repeated_passages(spark, width, group_rows):
    rows = corpus(width)
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), width=width, group_rows=group_rows, digest=True)
    assert sorted(map(tuple, got.drop("repeats").collect()), key=str) == expected(rows, width)


def test_text_and_ranges(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "x b c d"), (3, "q")], SCHEMA)
    clashing = docs.withColumn("k1", F.lit("k")).withColumn("hits", F.lit(1)).withColumn("n_words", F.lit(None))
    got = {r.doc_id: (r.text, [tuple(x) for x in r.repeats]) for r in remove_repeats(clashing, width=3).collect()}
    assert got == {1: ("a e", [(1, 4)]), 2: ("x", [(1, 4)]), 3: ("q", [])}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
