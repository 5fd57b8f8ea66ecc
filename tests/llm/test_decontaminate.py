"""Benchmark windows in texts against a search for every window in turn."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from qualivault.llm import decontaminate
from qualivault.llm.decontaminate import clean_documents, find_benchmark_text


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window):
    wanted = []
    for item, text in items:
        w = words(text)
        n = min(window, len(w))
        wanted += [(str(item), w[i:i + n]) for i in range(len(w) - n + 1) if n]
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, x in wanted:
            for i in range(len(w) - len(x) + 1):
                if w[i:i + len(x)] == x:
                    hit.update(range(i, i + len(x)))
                    found.add(item)
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), len(hit) > 0 and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 300])
def test_finds_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontaminate, "PIECE_BYTES", block_bytes // 10)
    rng = random.Random(2)  # made-up texts
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(["The", "cat", "sät", "on", "9", "mat", "É"]) for _ in range(n))
    items = [(i, text(rng.choice([2, 4, 5, 9, 20]))) for i in range(12)] + [(50, None), (51, "..."), (10, text(6)), (None, text(7))]
    docs = []
    for i in range(80):
        parts = [text(rng.randint(0, 60)), (rng.choice(items)[1] or "").upper(), text(rng.randint(0, 30))]
        docs.append((i, " ".join(parts)))
    docs += [(200, None), (201, ""), (202, "!?"), (None, items[0][1]), docs[3], docs[3], (203, text(30_000))]
    got = find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_hit", F.lit("x")),
                              spark.createDataFrame(items, "item_id long, text string"), window=5)
    assert sorted(map(tuple, got.drop("items", "spans").collect()), key=str) == expected(docs, items, 5)


def test_clean_documents_need_no_more_for_a_benchmark_in_blocks(spark, monkeypatch):
    rng = random.Random(3)  # made-up texts
    text = lambda n: " ".join(str(rng.randint(0, 99)) for _ in range(n))
    items = spark.createDataFrame([(i, text(30)) for i in range(20)], "item_id long, text string")
    copied = [r.text for r in items.collect()]
    docs = [(i, text(50) + " " + (rng.choice(copied) if i % 3 == 0 else ""), {"a": i}) for i in range(60)] + [(None, None, None), (3, "", None)]
    docs = spark.createDataFrame(docs, "k1 long, text string, tags map<string, int>")
    whole = sorted(map(str, clean_documents(docs, items).collect()))
    assert len(whole) == 42
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 400)
    assert sorted(map(str, clean_documents(docs, items).collect())) == whole


def test_spans_and_items(spark):
    got = find_benchmark_text(spark.createDataFrame([(1, "x A b, c d y a b c")], "doc_id long, text string"),
                              spark.createDataFrame([(7, "a b c d")], "item_id long, text string"), window=3).first()
    assert (got["items"], [tuple(s) for s in got.spans]) == (["7"], [(1, 5), (6, 9)])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(docs, none).first().n_hit == 0
    assert find_benchmark_text(docs.limit(0), none).collect() == []
